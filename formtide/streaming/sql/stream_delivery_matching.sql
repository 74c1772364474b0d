-- Accepted requests that arrived in time, with their reply if it came within a minute.
-- uses: gated_requests, classified_responses
SELECT g.request_id, coalesce(outcome, 'timeout') AS outcome,
  (epoch_us(r.ts) - epoch_us(g.ts)) / 1e6 AS latency_seconds
FROM gated_requests g LEFT JOIN classified_responses r
  ON r.request_id = g.request_id AND r.received_at <= r.ts + INTERVAL 10 MINUTES
  AND r.ts BETWEEN g.ts AND g.ts + INTERVAL 60 SECONDS
WHERE accepted AND g.received_at <= g.ts + INTERVAL 10 MINUTES
