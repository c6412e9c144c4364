SELECT CustomerId,
       CAST(strptime(CAST(min(OrderDateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS FirstOrderDate,
       CAST(strptime(CAST(max(OrderDateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS LastOrderDate,
       count(DISTINCT OrderId) AS OrderCount, count(*) AS LineCount,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit,
       CAST(sum(Sales) AS DOUBLE) / nullif(CAST(count(DISTINCT OrderId) AS DOUBLE), 0) AS AvgOrderSales
FROM fact GROUP BY CustomerId
