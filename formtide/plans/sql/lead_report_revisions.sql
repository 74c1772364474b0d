-- The daily report recomputed as of every day, keeping the versions of a line that differ.
-- uses: gated_requests, response_outcomes
WITH accepted AS (
  SELECT request_id, service, timezone('UTC', ts)::DATE AS request_day,
    timezone('UTC', received_at)::DATE AS since
  FROM gated_requests WHERE accepted
), successes AS (
  SELECT DISTINCT request_id, timezone('UTC', received_at)::DATE AS delivered_since
  FROM delivery_responses JOIN response_outcomes USING (request_id)
  WHERE outcome = 'success'
), reviews AS (
  SELECT request_id, verdict, timezone('UTC', reviewed_at)::DATE AS valid_from,
    lead(timezone('UTC', reviewed_at)::DATE, 1, 'infinity'::DATE)
      OVER (PARTITION BY request_id ORDER BY reviewed_at, review_id) AS valid_until
  FROM lead_reviews
), days AS (
  SELECT since AS known_day FROM accepted
  UNION SELECT delivered_since FROM successes
  UNION SELECT valid_from FROM reviews
), reports AS (
  SELECT request_day, service, known_day, count(*) AS requests,
    count(*) FILTER (delivered_since <= known_day) AS delivered,
    count(*) FILTER (verdict = 'won') AS won, count(*) FILTER (verdict = 'lost') AS lost,
    count(*) FILTER (verdict = 'spam') AS spam
  FROM accepted a JOIN days ON since <= known_day
    LEFT JOIN successes USING (request_id)
    LEFT JOIN reviews r
      ON r.request_id = a.request_id AND valid_from <= known_day AND known_day < valid_until
  GROUP BY request_day, service, known_day
), changed AS (
  SELECT * FROM reports
  QUALIFY [requests, delivered, won, lost, spam] IS DISTINCT FROM
    lag([requests, delivered, won, lost, spam])
      OVER (PARTITION BY request_day, service ORDER BY known_day)
)
SELECT request_day, service, known_day, (row_number() OVER line)::INT AS revision,
  lead(known_day) OVER line IS NULL AS is_current, requests, delivered, won, lost, spam
FROM changed
WINDOW line AS (PARTITION BY request_day, service ORDER BY known_day)
