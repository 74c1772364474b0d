-- Runs of at least three connection errors.
-- uses: classified_responses
SELECT first(request_id ORDER BY ts, request_id) AS first_request_id, min(ts) AS started_at,
  max(ts) AS last_failure_at, count(*) AS failures,
  last(next_ts ORDER BY ts, request_id) AS recovered_at
FROM (
  SELECT *, lead(ts) OVER (ORDER BY ts, request_id) AS next_ts,
    row_number() OVER (ORDER BY ts, request_id)
      - row_number() OVER (PARTITION BY outcome ORDER BY ts, request_id) AS island
  FROM classified_responses
)
WHERE outcome = 'connectionError'
GROUP BY island
HAVING count(*) >= 3
