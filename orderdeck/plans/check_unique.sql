, per_id AS (
    SELECT OrderItemId, count(*) AS RowCount, count(DISTINCT extracted_at) AS Extracts
    FROM order_lines GROUP BY OrderItemId HAVING count(*) >= 2
), distinct_rows AS (
    SELECT OrderItemId, count(*) AS DistinctRows FROM (SELECT DISTINCT * FROM order_lines) GROUP BY OrderItemId
)
SELECT p.OrderItemId, p.RowCount, d.DistinctRows, p.Extracts
FROM per_id p JOIN distinct_rows d USING (OrderItemId)
