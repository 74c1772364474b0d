-- Outcomes and latency percentiles of each day's accepted requests.
-- uses: gated_requests, classified_responses
SELECT request_day, count(*) AS sent, count(*) FILTER (outcome = 'success') AS successes,
  count(*) FILTER (outcome = 'error') AS errors,
  count(*) FILTER (outcome = 'connectionError') AS connection_errors,
  count(*) FILTER (outcome IS NULL) AS unanswered, successes / sent AS success_rate,
  list(latency ORDER BY latency)[(count(latency) + 1) // 2] AS median_seconds,
  list(latency ORDER BY latency)[(count(latency) * 95 + 99) // 100] AS p95_seconds
FROM (
  SELECT request_day, outcome,
    CASE WHEN r.ts >= g.ts THEN (epoch_us(r.ts) - epoch_us(g.ts)) / 1e6 END AS latency
  FROM gated_requests g LEFT JOIN classified_responses r USING (request_id)
  WHERE accepted
)
GROUP BY request_day
