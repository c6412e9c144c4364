, cur AS (
    SELECT * FROM stock_levels
    QUALIFY row_number() OVER (PARTITION BY ProductCardId, WarehouseCode ORDER BY CountedAt DESC) = 1
), stock AS (
    SELECT ProductCardId, CAST(sum(OnHand) AS BIGINT) AS OnHand, CAST(sum(ReorderPoint) AS BIGINT) AS ReorderPoint
    FROM cur GROUP BY ProductCardId
), sold AS (
    SELECT ProductCardId, sum(OrderItemQuantity) AS s FROM fact GROUP BY ProductCardId
)
SELECT p.ProductCardId, p.ProductName, st.OnHand, st.ReorderPoint, CAST(coalesce(so.s, 0) AS BIGINT) AS UnitsSold,
       CASE WHEN st.OnHand IS NULL THEN NULL WHEN st.OnHand <= 0 THEN 'Out'
            WHEN st.OnHand <= st.ReorderPoint THEN 'Low' ELSE 'Available' END AS StockStatus
FROM dim_product p LEFT JOIN stock st USING (ProductCardId) LEFT JOIN sold so USING (ProductCardId)
