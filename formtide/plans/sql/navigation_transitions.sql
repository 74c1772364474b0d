-- Adjacent steps on each load's path through the page's links.
-- uses: gated_requests
WITH paths AS (
  SELECT load_id, ['(start)'] || list(item ORDER BY ts, event_id) || [
    CASE WHEN load_id IN (SELECT load_id FROM gated_requests WHERE accepted)
      THEN '(request)' ELSE '(exit)' END] AS path
  FROM (SELECT DISTINCT * FROM ui_events WHERE kind = 'nav' AND item IS NOT NULL)
  GROUP BY load_id
)
SELECT from_step, to_step, count(*) AS transitions, count(DISTINCT load_id) AS loads,
  count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS probability
FROM (SELECT load_id, unnest(path[:-2]) AS from_step, unnest(path[2:]) AS to_step FROM paths)
GROUP BY from_step, to_step
