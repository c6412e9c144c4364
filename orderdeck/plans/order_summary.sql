SELECT OrderId, min(CustomerId) AS CustomerId, min(OrderDateKey) AS OrderDateKey,
       count(*) AS LineCount, CAST(sum(OrderItemQuantity) AS BIGINT) AS TotalUnits,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit,
       coalesce(bool_or(IsLateDelivery = 1), false) AS AnyLate
FROM fact GROUP BY OrderId
