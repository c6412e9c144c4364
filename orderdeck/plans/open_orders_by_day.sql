, days AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2018-02-28', INTERVAL 1 DAY))::DATE AS Day),
open_lines AS (SELECT *, strptime(OrderDateKey::VARCHAR, '%Y%m%d')::DATE AS ordered, strptime(ShipDateKey::VARCHAR, '%Y%m%d')::DATE AS shipped FROM fact)
SELECT Day, count(OrderItemId) AS OpenLines, count(DISTINCT OrderId) AS OpenOrders, coalesce(sum(Sales), 0)::DECIMAL(22,2) AS OpenSales
FROM days LEFT JOIN open_lines ON Day >= ordered AND Day < shipped GROUP BY Day ORDER BY Day
