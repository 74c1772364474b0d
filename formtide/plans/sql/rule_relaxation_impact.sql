-- The requests and loads that each violation costs on its own.
-- uses: gated_requests
SELECT violation, count(*) AS requests, count(*) FILTER (violation = violations) AS sole_requests,
  count(*) FILTER (violation = violations AND NOT warned) AS unwarned_requests,
  count(DISTINCT load_id) FILTER (
    violation = violations AND load_id NOT IN (SELECT load_id FROM gated_requests WHERE accepted)
  ) AS lost_loads
FROM (SELECT *, unnest(string_split(violations, ',')) AS violation FROM gated_requests)
WHERE NOT accepted
GROUP BY violation
