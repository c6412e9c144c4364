, order_days AS (SELECT DISTINCT CustomerId, strptime(OrderDateKey::VARCHAR, '%Y%m%d')::DATE AS day FROM fact),
followed AS (SELECT *, lead(day) OVER (PARTITION BY CustomerId ORDER BY day) AS next, (SELECT max(day) FROM order_days) AS last FROM order_days),
waits AS (SELECT CustomerSegment, date_diff('day', day, coalesce(next, last)) AS Days, next IS NOT NULL AS ended FROM followed JOIN dim_customer USING (CustomerId)),
steps AS (SELECT a.CustomerSegment, a.Days, count(*) FILTER (ended) AS Returned,
                 (SELECT count(*) FROM waits b WHERE b.CustomerSegment IS NOT DISTINCT FROM a.CustomerSegment AND b.Days >= a.Days) AS AtRisk
          FROM waits a GROUP BY ALL HAVING count(*) FILTER (ended) > 0)
SELECT CustomerSegment, Days::INTEGER AS Days, Returned, AtRisk,
       100 * product(1 - Returned / AtRisk) OVER (PARTITION BY CustomerSegment ORDER BY Days ROWS UNBOUNDED PRECEDING) AS WaitingPct
FROM steps
