, per AS (
    SELECT s.ShippingMode, CAST(f.DaysForShippingReal - f.DaysForShipmentScheduled AS INTEGER) AS DaysOverSchedule,
           count(*) AS LineCount
    FROM fact f JOIN dim_shipping s USING (ShippingModeKey)
    WHERE f.DaysForShippingReal IS NOT NULL AND f.DaysForShipmentScheduled IS NOT NULL
    GROUP BY 1, 2
)
SELECT ShippingMode, DaysOverSchedule, LineCount,
       CAST(LineCount AS DOUBLE) / CAST(sum(LineCount) OVER (PARTITION BY ShippingMode) AS DOUBLE) * 100 AS SharePct,
       CAST(sum(LineCount) OVER (PARTITION BY ShippingMode ORDER BY DaysOverSchedule
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(LineCount) OVER (PARTITION BY ShippingMode) AS DOUBLE) * 100 AS CumulativePct
FROM per
