, active AS (
    SELECT DISTINCT CustomerId,
           strftime(strptime(CAST(OrderDateKey AS VARCHAR), '%Y%m%d'), '%Y-%m') AS ym
    FROM fact
), idx AS (
    SELECT CustomerId, ym,
           CAST(substr(ym, 1, 4) AS INTEGER) * 12 + CAST(substr(ym, 6, 2) AS INTEGER) - 1 AS mi
    FROM active
), cohort AS (
    SELECT CustomerId, min(mi) AS c, min(ym) AS CohortMonth FROM idx GROUP BY CustomerId
), sizes AS (
    SELECT CohortMonth, count(*) AS CohortSize FROM cohort GROUP BY CohortMonth
)
SELECT co.CohortMonth, CAST(i.mi - co.c AS INTEGER) AS MonthsSince, count(*) AS ActiveCustomers,
       s.CohortSize, CAST(count(*) AS DOUBLE) / CAST(s.CohortSize AS DOUBLE) * 100 AS RetentionPct
FROM idx i JOIN cohort co USING (CustomerId) JOIN sizes s USING (CohortMonth)
GROUP BY co.CohortMonth, i.mi - co.c, s.CohortSize
