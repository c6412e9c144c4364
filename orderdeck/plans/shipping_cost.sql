, lg AS (
    SELECT * FROM line_logistics
    QUALIFY row_number() OVER (PARTITION BY OrderItemId ORDER BY RecordedAt DESC) = 1
)
SELECT s.ShippingMode, count(*) AS CostedLines, CAST(sum(l.ShippingCost) AS DECIMAL(22,2)) AS TotalShippingCost,
       CAST(sum(l.ShippingCost) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS CostPerLine,
       CAST(sum(l.ShippingCost) AS DOUBLE) / nullif(CAST(sum(f.Sales) AS DOUBLE), 0) * 100 AS CostPctOfSales
FROM fact f JOIN lg l USING (OrderItemId) JOIN dim_shipping s USING (ShippingModeKey)
WHERE l.ShippingCost IS NOT NULL
GROUP BY s.ShippingMode
