SELECT CAST(OrderDateKey // 10000 AS SMALLINT) AS Year_Num,
       CAST((OrderDateKey // 100 % 100 + 2) // 3 AS TINYINT) AS Quarter_Num,
       'Q' || CAST((OrderDateKey // 100 % 100 + 2) // 3 AS VARCHAR) AS QuarterName,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales, CAST(sum(OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit,
       count(DISTINCT OrderId) AS OrderCount
FROM fact GROUP BY 1, 2, 3
