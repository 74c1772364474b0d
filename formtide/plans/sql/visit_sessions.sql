-- Each user's visits across the four logs.
WITH activity AS (
  SELECT 'load' AS log, load_id AS id, user_id, ts FROM page_loads
  UNION SELECT 'ui', event_id, user_id, ts FROM ui_events
  UNION SELECT 'field', event_id, user_id, ts FROM field_events
  UNION SELECT 'request', request_id, user_id, ts FROM quote_requests
), marked AS (
  SELECT *, (ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES)
    IS NOT TRUE AS starts
  FROM activity WHERE user_id IS NOT NULL
)
SELECT user_id, session_no, min(ts) AS started_at, max(ts) AS ended_at,
  count(*) FILTER (log = 'load') AS loads, count(*) FILTER (log IN ('ui', 'field')) AS interactions,
  count(*) FILTER (log = 'request') AS requests
FROM (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
  FROM marked
)
GROUP BY ALL
