-- Pointer events, numbered within their load, with the place of the marker that ends each drag.
SELECT *, min(place) FILTER (kind <> 'move') OVER (
    PARTITION BY load_id ORDER BY place ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
  ) AS end_place
FROM (
  SELECT *, row_number() OVER w AS place, count(*) FILTER (kind = 'down') OVER w AS episode
  FROM (SELECT DISTINCT * FROM ui_events WHERE kind IN ('down', 'move', 'up', 'leave'))
  WINDOW w AS (PARTITION BY load_id ORDER BY ts, event_id)
)
