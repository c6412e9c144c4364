, lg AS (
    SELECT * FROM line_logistics
    QUALIFY row_number() OVER (PARTITION BY OrderItemId ORDER BY RecordedAt DESC) = 1
), per AS (
    SELECT l.SupplierId, count(*) AS LineCount,
           CAST(count(*) FILTER (WHERE f.IsLateDelivery = 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS OnTimePct,
           CAST(count(*) FILTER (WHERE f.DeliveryStatus IS DISTINCT FROM 'Shipping canceled') AS DOUBLE)
               / CAST(count(*) AS DOUBLE) * 100 AS FulfilmentPct,
           avg(f.DaysForShippingReal) AS AvgLeadTimeDays
    FROM fact f JOIN lg l USING (OrderItemId) WHERE l.SupplierId IS NOT NULL
    GROUP BY l.SupplierId
)
SELECT per.SupplierId, sp.PartnerName, LineCount, OnTimePct, FulfilmentPct, AvgLeadTimeDays,
       CAST(rank() OVER (ORDER BY OnTimePct DESC NULLS LAST) AS INTEGER) AS SupplierRank
FROM per LEFT JOIN supply_partners sp USING (SupplierId)
