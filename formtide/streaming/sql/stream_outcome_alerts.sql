-- Outcomes over six-hour periods that start at every full hour.
-- uses: classified_responses
SELECT to_timestamp((floor(epoch_us(ts) / 3600e6) - hours_back) * 3600) AS period_start,
  count(*) AS responses, count(*) FILTER (outcome = 'error') AS errors,
  count(*) FILTER (outcome = 'connectionError') AS connection_errors,
  (errors + connection_errors) / responses AS failure_rate,
  responses >= 5 AND failure_rate > 0.5 AS alert
FROM classified_responses, range(6) AS hours(hours_back)
WHERE received_at <= ts + INTERVAL 10 MINUTES
GROUP BY period_start
