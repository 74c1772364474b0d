-- Each user's visits, from the events that arrived in time.
-- uses: on_time_events
WITH marked AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES AS breaks
  FROM on_time_events WHERE user_id IS NOT NULL
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS interactions,
  count(*) FILTER (kind = 'submit') AS submits
FROM (
  SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
GROUP BY user_id, visit
