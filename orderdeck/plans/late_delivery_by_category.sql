SELECT p.DepartmentName, p.CategoryName, count(*) AS OrderLineCount,
       count(*) FILTER (WHERE f.IsLateDelivery = 1) AS LateCount,
       CAST(count(*) FILTER (WHERE f.IsLateDelivery = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS LatePct,
       avg(f.DaysForShippingReal - f.DaysForShipmentScheduled) AS AvgDaysOverSchedule
FROM fact f JOIN dim_product p USING (ProductCardId)
GROUP BY 1, 2
