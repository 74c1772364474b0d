-- The depth and direction of every scroll sample.
SELECT event_id, load_id, y,
  lag(y, 1, 0) OVER (PARTITION BY load_id ORDER BY ts, event_id) AS previous_y,
  y > 100 AS past_threshold, y > 200 AND y > previous_y AS advancing
FROM (SELECT DISTINCT * FROM ui_events WHERE kind = 'scroll' AND isfinite(y))
