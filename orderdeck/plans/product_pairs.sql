, op AS (SELECT DISTINCT OrderId, ProductCardId FROM fact),
pairs AS (
    SELECT a.ProductCardId AS ProductA, b.ProductCardId AS ProductB, count(*) AS OrderCount
    FROM op a JOIN op b ON a.OrderId = b.OrderId AND a.ProductCardId < b.ProductCardId
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT ProductA, ProductB, OrderCount,
       CAST(OrderCount AS DOUBLE) / CAST((SELECT count(DISTINCT OrderId) FROM fact) AS DOUBLE) * 100 AS SupportPct
FROM pairs
