SELECT strftime(strptime(CAST(OrderDateKey AS VARCHAR), '%Y%m%d'), '%Y-%m') AS YearMonth,
       count(*) AS OrderLineCount, avg(DaysForShippingReal) AS AvgActualShippingDays,
       avg(DaysForShipmentScheduled) AS AvgScheduledShippingDays,
       CAST(count(*) FILTER (WHERE IsLateDelivery = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100
           AS LateDeliveryPct
FROM fact GROUP BY 1
