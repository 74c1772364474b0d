-- Per day and service: the delivered requests opened, closed and still waiting, and their ages.
-- uses: gated_requests, response_outcomes
WITH waits AS (
  SELECT service, received_at, timezone('UTC', received_at)::DATE AS opened_day, (
      SELECT timezone('UTC', min(greatest(reviewed_at, g.received_at)))::DATE FROM lead_reviews r
      WHERE r.request_id = g.request_id AND verdict IS NOT NULL
    ) AS closed_day
  FROM gated_requests g JOIN response_outcomes USING (request_id)
  WHERE accepted AND outcome = 'success'
), days AS (
  SELECT unnest(generate_series(
    min(opened_day), max(coalesce(closed_day, opened_day)), INTERVAL 1 DAY
  ))::DATE AS backlog_day
  FROM waits
), listed AS (
  SELECT backlog_day, service, count(*) FILTER (opened_day = backlog_day) AS opened,
    count(*) FILTER (closed_day = backlog_day) AS closed,
    list((epoch_us((backlog_day + 1)::TIMESTAMP) - epoch_us(received_at)) / 3.6e9
      ORDER BY received_at DESC)
      FILTER (opened_day <= backlog_day AND (closed_day <= backlog_day) IS NOT TRUE) AS ages
  FROM days, waits
  GROUP BY backlog_day, service
)
SELECT backlog_day, service, opened, closed, coalesce(len(ages), 0) AS backlog,
  ages[(len(ages) + 1) // 2] AS median_age_hours, ages[-1] AS oldest_hours
FROM listed
