-- Each day's greatest number of requests in flight at the start of one.
WITH flights AS (
  SELECT DISTINCT request_id, q.ts AS sent_at, r.ts AS answered_at
  FROM quote_requests q JOIN delivery_responses r USING (request_id)
  WHERE r.ts > q.ts
), crowds AS (
  SELECT f.request_id, f.sent_at, count(*) AS in_flight
  FROM flights f JOIN flights o ON o.sent_at <= f.sent_at AND f.sent_at < o.answered_at
  GROUP BY ALL
)
SELECT timezone('UTC', sent_at)::DATE AS request_day, count(*) AS started, max(in_flight) AS peak,
  first(sent_at ORDER BY in_flight DESC, sent_at) AS peak_at
FROM crowds
GROUP BY ALL
