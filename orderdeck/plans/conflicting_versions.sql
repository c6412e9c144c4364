, v AS (
    SELECT OrderItemId, extracted_at, any_value(OrderStatus) AS OrderStatus,
           any_value(DeliveryStatus) AS DeliveryStatus
    FROM order_lines GROUP BY OrderItemId, extracted_at
)
SELECT OrderItemId, count(*) AS Versions, min(extracted_at) AS FirstExtract, max(extracted_at) AS LatestExtract,
       arg_min_null(OrderStatus, extracted_at) AS FirstStatus,
       arg_max_null(OrderStatus, extracted_at) AS LatestStatus,
       arg_min_null(DeliveryStatus, extracted_at) AS FirstDelivery,
       arg_max_null(DeliveryStatus, extracted_at) AS LatestDelivery
FROM v GROUP BY OrderItemId HAVING count(*) >= 2
