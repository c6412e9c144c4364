, joined AS (
    SELECT r.Market, r.OrderRegion, r.OrderCountry, r.OrderState, r.OrderCity,
           f.OrderId, f.Sales, f.OrderProfitPerOrder
    FROM fact f JOIN dim_region r USING (RegionKey)
), levels AS (
    SELECT 'market' AS GeoLevel, Market, NULL AS OrderRegion, NULL AS OrderCountry, NULL AS OrderState,
           NULL AS OrderCity, OrderId, Sales, OrderProfitPerOrder FROM joined
    UNION ALL SELECT 'region', Market, OrderRegion, NULL, NULL, NULL, OrderId, Sales, OrderProfitPerOrder FROM joined
    UNION ALL SELECT 'country', Market, OrderRegion, OrderCountry, NULL, NULL, OrderId, Sales, OrderProfitPerOrder FROM joined
    UNION ALL SELECT 'state', Market, OrderRegion, OrderCountry, OrderState, NULL, OrderId, Sales, OrderProfitPerOrder FROM joined
    UNION ALL SELECT 'city', Market, OrderRegion, OrderCountry, OrderState, OrderCity, OrderId, Sales, OrderProfitPerOrder FROM joined
)
SELECT GeoLevel, Market, OrderRegion, OrderCountry, OrderState, OrderCity,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit,
       count(DISTINCT OrderId) AS OrderCount,
       CAST(sum(OrderProfitPerOrder) AS DOUBLE) / nullif(CAST(sum(Sales) AS DOUBLE), 0) * 100
           AS ProfitMarginPct
FROM levels GROUP BY ALL
