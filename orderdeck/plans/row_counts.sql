SELECT (SELECT count(*) FROM order_lines) AS StagingRows,
       (SELECT count(DISTINCT OrderItemId) FROM order_lines) AS DistinctLines,
       (SELECT count(*) FROM fact) AS FactRows,
       (SELECT count(*) FROM prepared WHERE Reason IS NOT NULL) AS RejectedRows,
       (SELECT count(*) FROM dim_customer) AS Customers,
       (SELECT count(*) FROM dim_product) AS Products,
       (SELECT count(*) FROM dim_region) AS Regions,
       (SELECT count(*) FROM dim_shipping) AS Modes
