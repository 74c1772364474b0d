-- Accepted requests, leads and deliveries with all subtotals.
-- uses: gated_requests, classified_responses
SELECT coalesce(week, 'all') AS week_start, coalesce(code, 'all') AS service,
  coalesce(language, 'all') AS lang, count(*) AS requests, count(DISTINCT lower(email)) AS leads,
  count(*) FILTER (outcome = 'success') AS delivered
FROM (
  SELECT strftime(date_trunc('week', request_day), '%Y-%m-%d') AS week, service AS code,
    CASE WHEN lang IN ('es', 'en') THEN lang ELSE 'other' END AS language, email, outcome
  FROM gated_requests LEFT JOIN classified_responses USING (request_id)
  WHERE accepted
)
GROUP BY CUBE (week, code, language)
HAVING count(*) > 0
