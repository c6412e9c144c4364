, records AS (SELECT DISTINCT ON (OrderItemId, RecordedAt) OrderItemId, RecordedAt, ShippingCost FROM line_logistics),
versions AS (SELECT DISTINCT ON (OrderItemId, extracted_at) OrderItemId, extracted_at, OrderStatus, DeliveryStatus FROM order_lines)
SELECT r.OrderItemId, r.RecordedAt, r.ShippingCost, v.extracted_at AS KnownSince, v.OrderStatus AS StatusWhenBooked,
       v.DeliveryStatus AS DeliveryWhenBooked, l.OrderStatus AS LatestStatus
FROM records r
LEFT JOIN versions v ON v.OrderItemId = r.OrderItemId
  AND v.extracted_at = (SELECT max(extracted_at) FROM versions x WHERE x.OrderItemId = r.OrderItemId AND x.extracted_at <= r.RecordedAt)
LEFT JOIN versions l ON l.OrderItemId = r.OrderItemId
  AND l.extracted_at = (SELECT max(extracted_at) FROM versions x WHERE x.OrderItemId = r.OrderItemId)
