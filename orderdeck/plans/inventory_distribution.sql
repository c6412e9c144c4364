, cur AS (
    SELECT * FROM stock_levels
    QUALIFY row_number() OVER (PARTITION BY ProductCardId, WarehouseCode ORDER BY CountedAt DESC) = 1
), stock AS (
    SELECT ProductCardId, sum(OnHand) AS OnHand FROM cur GROUP BY ProductCardId
), per AS (
    SELECT p.DepartmentName, p.CategoryName, CAST(sum(s.OnHand) AS BIGINT) AS UnitsOnHand,
           CAST(sum(s.OnHand * p.ProductPrice) AS DECIMAL(38,2)) AS StockValue
    FROM dim_product p JOIN stock s USING (ProductCardId) WHERE s.OnHand IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(UnitsOnHand AS DOUBLE) / nullif(CAST(sum(UnitsOnHand) OVER () AS DOUBLE), 0) * 100 AS UnitSharePct
FROM per
