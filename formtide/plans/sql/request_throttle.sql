-- Each user's requests taken one by one, remembering the last admitted.
WITH RECURSIVE numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, request_id) AS place
  FROM (SELECT DISTINCT request_id, user_id, ts FROM quote_requests)
), walk AS (
  SELECT request_id, user_id, place, request_id AS holder, ts AS held_since
  FROM numbered WHERE place = 1 OR user_id IS NULL
  UNION ALL
  SELECT n.request_id, n.user_id, n.place,
    CASE WHEN ts >= held_since + INTERVAL 60 SECONDS THEN n.request_id ELSE holder END,
    CASE WHEN ts >= held_since + INTERVAL 60 SECONDS THEN ts ELSE held_since END
  FROM walk JOIN numbered n ON n.user_id = walk.user_id AND n.place = walk.place + 1
)
SELECT request_id, user_id, holder = request_id AS admitted,
  nullif(holder, request_id) AS blocked_by
FROM walk
