SELECT r.Market, s.ShippingMode, count(*) AS OrderLineCount,
       count(*) FILTER (WHERE f.IsLateDelivery = 1) AS LateCount,
       CAST(count(*) FILTER (WHERE f.IsLateDelivery = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS LatePct
FROM fact f JOIN dim_region r USING (RegionKey) JOIN dim_shipping s USING (ShippingModeKey)
GROUP BY 1, 2
