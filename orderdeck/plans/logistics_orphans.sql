SELECT 'orphan_record' AS Kind, count(*) AS Rows, count(DISTINCT OrderItemId) AS Ids
FROM line_logistics WHERE OrderItemId NOT IN (SELECT OrderItemId FROM order_lines WHERE OrderItemId IS NOT NULL)
UNION ALL
SELECT 'line_without_record', count(*), count(*)
FROM fact WHERE OrderItemId NOT IN (SELECT OrderItemId FROM line_logistics)
UNION ALL
SELECT 'unknown_supplier', count(*), count(DISTINCT SupplierId)
FROM line_logistics WHERE SupplierId IS NOT NULL AND SupplierId NOT IN (SELECT SupplierId FROM supply_partners)
