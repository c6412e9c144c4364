, m AS (
    SELECT YearMonth, TotalSales AS MonthSales,
           CAST(substr(YearMonth, 1, 4) AS INTEGER) * 12 + CAST(substr(YearMonth, 6, 2) AS INTEGER) - 1 AS mi
    FROM monthly
)
SELECT a.YearMonth, CAST(a.MonthSales AS DECIMAL(22,2)) AS MonthSales,
       CAST(b.MonthSales AS DECIMAL(22,2)) AS PriorMonthSales,
       CAST(c.MonthSales AS DECIMAL(22,2)) AS SameMonthPriorYearSales,
       CAST(a.MonthSales - b.MonthSales AS DOUBLE) / nullif(CAST(b.MonthSales AS DOUBLE), 0) * 100 AS MoMGrowthPct,
       CAST(a.MonthSales - c.MonthSales AS DOUBLE) / nullif(CAST(c.MonthSales AS DOUBLE), 0) * 100 AS YoYGrowthPct
FROM m a LEFT JOIN m b ON b.mi = a.mi - 1 LEFT JOIN m c ON c.mi = a.mi - 12
