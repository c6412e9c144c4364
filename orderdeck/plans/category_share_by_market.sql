, per AS (
    SELECT r.Market, p.CategoryName, sum(f.Sales) AS TotalSales
    FROM fact f JOIN dim_region r USING (RegionKey) JOIN dim_product p USING (ProductCardId)
    GROUP BY 1, 2
)
SELECT Market, CategoryName, CAST(TotalSales AS DECIMAL(22,2)) AS TotalSales,
       CAST(TotalSales AS DOUBLE) / nullif(CAST(sum(TotalSales) OVER (PARTITION BY Market) AS DOUBLE), 0) * 100
           AS MarketSharePct,
       CAST(rank() OVER (PARTITION BY Market ORDER BY TotalSales DESC NULLS LAST) AS INTEGER) AS CategoryRank
FROM per
