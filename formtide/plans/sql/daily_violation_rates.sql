-- Each violation's daily rate, and its rate over the seven days before.
-- uses: gated_requests
WITH daily AS (
  SELECT request_day, violation, count(*) AS requests,
    count(*) FILTER (list_contains(string_split(violations, ','), violation)) AS failures
  FROM gated_requests, (
    SELECT DISTINCT unnest(string_split(violations, ',')) AS violation
    FROM gated_requests WHERE NOT accepted
  )
  GROUP BY ALL
)
SELECT *, failures / requests AS rate, (
    SELECT sum(b.failures) / sum(b.requests) FROM daily b
    WHERE b.violation = d.violation AND d.request_day - b.request_day BETWEEN 1 AND 7
  ) AS baseline_rate
FROM daily d
