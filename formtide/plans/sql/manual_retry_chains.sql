-- Chains of accepted requests that begin with a failed send.
-- uses: gated_requests, classified_responses
WITH sends AS (
  SELECT request_id, load_id, g.ts, lower(email) AS email,
    coalesce(outcome, 'unanswered') AS outcome
  FROM gated_requests g LEFT JOIN classified_responses USING (request_id)
  WHERE accepted
), marked AS (
  SELECT *, (lag(outcome) OVER w <> 'success' AND lag(email) OVER w = email) IS NOT TRUE AS starts
  FROM sends
  WINDOW w AS (PARTITION BY load_id ORDER BY ts, request_id)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY load_id ORDER BY ts, request_id) AS chain
  FROM marked
)
SELECT max(request_id) FILTER (starts) AS first_request_id, load_id, count(*) AS attempts,
  max(outcome) FILTER (starts) AS first_outcome,
  last(outcome ORDER BY ts, request_id) AS last_outcome,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds, last_outcome <> 'success' AS lost
FROM numbered
GROUP BY load_id, chain
HAVING first_outcome <> 'success'
