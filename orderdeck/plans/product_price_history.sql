SELECT ProductCardId, ProductPrice, min(OrderTs) AS FirstSeen, max(OrderTs) AS LastSeen, count(*) AS LineCount,
       CAST(sum(OrderItemQuantity) AS BIGINT) AS UnitsSold
FROM prepared WHERE Reason IS NULL GROUP BY ProductCardId, ProductPrice
