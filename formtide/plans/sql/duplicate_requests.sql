-- Each accepted request's place in its run of requests with the same content.
-- uses: gated_requests
WITH marked AS (
  SELECT request_id, ts, [lower(email), service, message] AS content,
    ts > lag(ts) OVER (PARTITION BY content ORDER BY ts, request_id) + INTERVAL 24 HOURS AS breaks
  FROM gated_requests WHERE accepted
), runs AS (
  SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY content ORDER BY ts, request_id) AS run
  FROM marked
)
SELECT request_id, first(request_id) OVER w AS original_id, row_number() OVER w - 1 AS copy_no,
  copy_no > 0 AS is_duplicate
FROM runs
WINDOW w AS (PARTITION BY content, run ORDER BY ts, request_id)
