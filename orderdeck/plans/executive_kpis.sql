SELECT CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit,
       CAST(sum(OrderProfitPerOrder) AS DOUBLE) / nullif(CAST(sum(Sales) AS DOUBLE), 0) * 100
           AS ProfitMarginPct,
       count(DISTINCT OrderId) AS OrderCount, avg(DeliveryDays) AS AvgDeliveryDays,
       CAST(count(*) FILTER (WHERE IsLateDelivery = 1) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) * 100
           AS LatePct
FROM fact
