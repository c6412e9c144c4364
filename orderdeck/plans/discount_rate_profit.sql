SELECT OrderItemDiscountRate, count(*) AS OrderLineCount, CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(OrderItemDiscount) AS DECIMAL(22,2)) AS TotalDiscount,
       CAST(sum(OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit,
       CAST(sum(OrderProfitPerOrder) AS DOUBLE) / nullif(CAST(sum(Sales) AS DOUBLE), 0) * 100 AS ProfitMarginPct
FROM fact GROUP BY OrderItemDiscountRate
