SELECT c.CustomerSegment, count(DISTINCT f.CustomerId) AS Customers, count(DISTINCT f.OrderId) AS OrderCount,
       count(*) AS OrderLineCount, CAST(sum(f.Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(f.OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit,
       CAST(sum(f.OrderProfitPerOrder) AS DOUBLE) / nullif(CAST(sum(f.Sales) AS DOUBLE), 0) * 100 AS ProfitMarginPct
FROM fact f JOIN dim_customer c USING (CustomerId)
GROUP BY c.CustomerSegment
