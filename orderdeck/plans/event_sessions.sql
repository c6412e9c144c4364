, counted AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true)::INTEGER AS new FROM counted),
visits AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS SessionStart, max(ts) AS SessionEnd, count(*) AS Events, count(*) FILTER (event_type = 'purchase') AS Purchases
FROM visits GROUP BY user_id, visit
