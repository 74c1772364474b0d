-- Repeated, late, early and orphaned rows per log and arrival day.
WITH of_loads AS (
  SELECT 'page_loads' AS log_name, load_id AS id, load_id, ts, received_at FROM page_loads
  UNION ALL SELECT 'ui_events', event_id, load_id, ts, received_at FROM ui_events
  UNION ALL SELECT 'field_events', event_id, load_id, ts, received_at FROM field_events
  UNION ALL SELECT 'language_changes', event_id, load_id, ts, received_at FROM language_changes
  UNION ALL SELECT 'quote_requests', request_id, load_id, ts, received_at FROM quote_requests
), logged AS (
  SELECT log_name, id, ts, received_at, load_id NOT IN (SELECT load_id FROM page_loads) AS orphan
  FROM of_loads
  UNION ALL
  SELECT 'delivery_responses', request_id, ts, received_at,
    request_id NOT IN (SELECT request_id FROM quote_requests)
  FROM delivery_responses
)
SELECT log_name, timezone('UTC', received_at)::DATE AS arrival_day,
  count(*) AS raw_rows, count(DISTINCT id) AS distinct_rows,
  count(DISTINCT id) FILTER (received_at > ts + INTERVAL 10 MINUTES) AS late_rows,
  count(DISTINCT id) FILTER (received_at < ts) AS early_rows,
  count(DISTINCT id) FILTER (orphan) AS orphan_rows
FROM logged
GROUP BY ALL
