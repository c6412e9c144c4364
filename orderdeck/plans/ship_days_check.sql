, g AS (
    SELECT ShippingModeKey,
           date_diff('day', strptime(CAST(OrderDateKey AS VARCHAR), '%Y%m%d'),
                     strptime(CAST(ShipDateKey AS VARCHAR), '%Y%m%d')) - DaysForShippingReal AS gap
    FROM fact
)
SELECT s.ShippingMode, count(*) AS OrderLineCount, count(*) FILTER (WHERE gap = 0) AS MatchingLines,
       count(*) FILTER (WHERE gap <> 0) AS MismatchedLines, avg(gap) AS AvgGapDays
FROM g JOIN dim_shipping s USING (ShippingModeKey)
GROUP BY s.ShippingMode
