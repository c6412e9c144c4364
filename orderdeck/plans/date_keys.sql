, v AS (
    SELECT OrderItemId, extracted_at, any_value(OrderDate) AS OrderDate, any_value(ShippingDate) AS ShippingDate
    FROM order_lines GROUP BY OrderItemId, extracted_at
)
SELECT OrderItemId, extracted_at,
       CAST(strftime(CASE WHEN regexp_full_match(OrderDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                          THEN try_strptime(OrderDate, '%m/%d/%Y %H:%M') END, '%Y%m%d') AS INTEGER) AS OrderDateKey,
       CAST(strftime(CASE WHEN regexp_full_match(ShippingDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                          THEN try_strptime(ShippingDate, '%m/%d/%Y %H:%M') END, '%Y%m%d') AS INTEGER) AS ShipDateKey
FROM v
