, per AS (
    SELECT CAST(OrderDateKey // 10000 AS INTEGER) AS OrderYear, PaymentType, count(*) AS OrderLineCount,
           count(DISTINCT OrderId) AS OrderCount, sum(Sales) AS TotalSales
    FROM fact GROUP BY 1, 2
)
SELECT OrderYear, PaymentType, OrderLineCount, OrderCount, CAST(TotalSales AS DECIMAL(22,2)) AS TotalSales,
       CAST(TotalSales AS DOUBLE) / nullif(CAST(sum(TotalSales) OVER (PARTITION BY OrderYear) AS DOUBLE), 0) * 100
           AS SalesSharePct
FROM per
