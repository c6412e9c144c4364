, r AS (
    SELECT extract_file, extracted_at, OrderItemId,
           CASE WHEN regexp_full_match(OrderDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN CAST(try_strptime(OrderDate, '%m/%d/%Y %H:%M') AS DATE) END AS od
    FROM order_lines
), f AS (
    SELECT OrderItemId, min(extracted_at) AS first_at FROM order_lines GROUP BY OrderItemId
)
SELECT r.extract_file, count(*) AS Rows,
       count(DISTINCT r.OrderItemId) FILTER (WHERE f.first_at >= r.extracted_at) AS NewLines,
       count(DISTINCT r.OrderItemId) FILTER (WHERE f.first_at < r.extracted_at) AS Corrections,
       count(DISTINCT r.OrderItemId) FILTER (WHERE date_diff('day', r.od, CAST(r.extracted_at AS DATE)) > 30)
           AS LateArrivals,
       min(r.od) AS OldestOrderDate
FROM r LEFT JOIN f USING (OrderItemId) GROUP BY r.extract_file
