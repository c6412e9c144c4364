, m AS (
    SELECT YearMonth, TotalSales, TotalProfit,
           CAST(TotalProfit AS DOUBLE) / nullif(CAST(TotalSales AS DOUBLE), 0) * 100 AS ProfitMarginPct
    FROM monthly
)
SELECT YearMonth, CAST(TotalSales AS DECIMAL(22,2)) AS TotalSales,
       CAST(TotalProfit AS DECIMAL(22,2)) AS TotalProfit, ProfitMarginPct,
       ProfitMarginPct - lag(ProfitMarginPct) OVER (ORDER BY YearMonth) AS MarginChangePts
FROM m
