, d AS (
    SELECT CASE WHEN regexp_full_match(OrderDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN CAST(try_strptime(OrderDate, '%m/%d/%Y %H:%M') AS DATE) END AS od,
           CASE WHEN regexp_full_match(ShippingDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN CAST(try_strptime(ShippingDate, '%m/%d/%Y %H:%M') AS DATE) END AS sd
    FROM order_lines
)
SELECT min(od) AS MinOrderDate, max(od) AS MaxOrderDate, min(sd) AS MinShipDate, max(sd) AS MaxShipDate,
       count(*) FILTER (WHERE od IS NULL) AS UnparseableOrderDates
FROM d
