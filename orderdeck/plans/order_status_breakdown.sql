SELECT OrderStatus, count(*) AS OrderLineCount, count(DISTINCT OrderId) AS OrderCount,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM fact) AS DOUBLE) * 100 AS LineSharePct
FROM fact GROUP BY OrderStatus
