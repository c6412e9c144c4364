, timed AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
step1 AS (SELECT user_id, ts AS started, ts FROM timed WHERE event_type = 'view'),
step2 AS (SELECT a.user_id, started, min(b.ts) AS ts FROM step1 a JOIN timed b USING (user_id) WHERE event_type = 'click' AND b.ts > a.ts AND b.ts <= started + INTERVAL 24 HOUR GROUP BY ALL),
step3 AS (SELECT a.user_id, started, min(b.ts) AS ts FROM step2 a JOIN timed b USING (user_id) WHERE event_type = 'signup' AND b.ts > a.ts AND b.ts <= started + INTERVAL 24 HOUR GROUP BY ALL),
step4 AS (SELECT a.user_id, started, min(b.ts) AS ts FROM step3 a JOIN timed b USING (user_id) WHERE event_type = 'purchase' AND b.ts > a.ts AND b.ts <= started + INTERVAL 24 HOUR GROUP BY ALL),
reached AS (
  SELECT 1 AS Step, 'view' AS EventType, (SELECT count(DISTINCT user_id) FROM step1) AS Users
  UNION ALL SELECT 2, 'click', (SELECT count(DISTINCT user_id) FROM step2)
  UNION ALL SELECT 3, 'signup', (SELECT count(DISTINCT user_id) FROM step3)
  UNION ALL SELECT 4, 'purchase', (SELECT count(DISTINCT user_id) FROM step4))
SELECT Step, EventType, Users, Users / nullif((SELECT Users FROM reached WHERE Step = 1), 0) * 100 AS PctOfFirst FROM reached ORDER BY Step
