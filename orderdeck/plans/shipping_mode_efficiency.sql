, per AS (
    SELECT s.ShippingMode, count(*) AS OrderLineCount,
           CAST(count(*) FILTER (WHERE f.IsLateDelivery = 0) AS DOUBLE)
               / nullif(CAST(count(f.IsLateDelivery) AS DOUBLE), 0) * 100 AS OnTimePct,
           avg(f.DaysForShippingReal - f.DaysForShipmentScheduled) AS AvgDaysOverSchedule
    FROM fact f JOIN dim_shipping s USING (ShippingModeKey)
    GROUP BY s.ShippingMode
)
SELECT *, CAST(rank() OVER (ORDER BY OnTimePct DESC NULLS LAST) AS INTEGER) AS EfficiencyRank FROM per
