, cur AS (
    SELECT * FROM stock_levels
    QUALIFY row_number() OVER (PARTITION BY ProductCardId, WarehouseCode ORDER BY CountedAt DESC) = 1
), stock AS (
    SELECT ProductCardId, CAST(sum(OnHand) AS BIGINT) AS OnHand, CAST(sum(ReorderPoint) AS BIGINT) AS ReorderPoint
    FROM cur GROUP BY ProductCardId HAVING sum(OnHand) IS NOT NULL
), dated AS (
    SELECT *, strptime(CAST(OrderDateKey AS VARCHAR), '%Y%m%d') AS day FROM fact
), sold AS (
    SELECT ProductCardId, CAST(sum(OrderItemQuantity) AS BIGINT) AS s FROM dated
    WHERE day > (SELECT max(day) FROM dated) - INTERVAL 90 DAY GROUP BY ProductCardId
), lg AS (
    SELECT * FROM line_logistics
    QUALIFY row_number() OVER (PARTITION BY OrderItemId ORDER BY RecordedAt DESC) = 1
), main AS (
    SELECT ProductCardId, SupplierId FROM fact JOIN lg USING (OrderItemId) WHERE SupplierId IS NOT NULL
    GROUP BY ProductCardId, SupplierId
    QUALIFY row_number() OVER (PARTITION BY ProductCardId ORDER BY count(*) DESC, SupplierId) = 1
)
SELECT p.ProductCardId, st.OnHand, st.ReorderPoint, coalesce(so.s, 0) AS UnitsSold,
       CASE WHEN so.s > 0 THEN st.OnHand * 90 / CAST(so.s AS DOUBLE) END AS DaysOfCover,
       greatest(0, CAST(ceil((3 * (coalesce(st.ReorderPoint, 0) - st.OnHand) + coalesce(so.s, 0)) / 3.0) AS BIGINT)) AS OrderUnits,
       m.SupplierId, sp.PartnerName
FROM dim_product p JOIN stock st USING (ProductCardId) LEFT JOIN sold so USING (ProductCardId)
LEFT JOIN main m USING (ProductCardId) LEFT JOIN supply_partners sp ON sp.SupplierId = m.SupplierId
