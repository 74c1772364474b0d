-- One row per drag.
-- uses: drag_positions
SELECT d.load_id, d.episode, d.ts AS started_at, coalesce(moves, 0) AS moves, final_target,
  coalesce(e.kind, 'open') AS ended_by, (epoch_us(e.ts) - epoch_us(d.ts)) / 1e6 AS seconds
FROM pointer_episodes d
LEFT JOIN (
  SELECT load_id, episode, count(*) AS moves, last(target ORDER BY place) AS final_target
  FROM drag_positions JOIN pointer_episodes USING (event_id, load_id, episode)
  GROUP BY ALL
) USING (load_id, episode)
LEFT JOIN pointer_episodes e ON e.load_id = d.load_id AND e.place = d.end_place
WHERE d.kind = 'down'
