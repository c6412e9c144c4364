SELECT OrderItemId, extracted_at, extract_file, count(*) AS Copies
FROM order_lines GROUP BY ALL HAVING count(*) >= 2
