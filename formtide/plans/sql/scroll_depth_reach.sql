-- The loads of each device that reach each depth.
SELECT device, depth_px::INT AS depth_px, count(*) AS loads,
  count(*) FILTER (depth >= depth_px) AS reached, reached / loads AS share
FROM (
  SELECT l.load_id, coalesce(device, 'unknown') AS device, greatest(max(y), 0) AS depth
  FROM page_loads l
  LEFT JOIN ui_events e ON e.load_id = l.load_id AND kind = 'scroll' AND isfinite(y)
  GROUP BY ALL
), generate_series(0, 10000, 500) AS depths(depth_px)
GROUP BY device, depth_px
