, dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, CAST(isodow(d) - 1 AS TINYINT) AS Weekday_Num,
           dayname(d) AS WeekdayName, CAST(CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS IsWeekend
    FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2018-02-28', INTERVAL 1 DAY))::DATE AS d)
)
SELECT c.Weekday_Num, c.WeekdayName, c.IsWeekend, count(*) AS OrderLineCount,
       count(DISTINCT f.OrderId) AS OrderCount, CAST(sum(f.Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(f.OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit
FROM fact f JOIN dim_date c ON c.DateKey = f.OrderDateKey
GROUP BY 1, 2, 3
