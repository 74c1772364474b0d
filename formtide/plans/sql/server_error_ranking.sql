-- The causes of failed deliveries, ranked.
-- uses: classified_responses
SELECT outcome, coalesce(http_status::VARCHAR, 'none') AS status,
  regexp_replace(coalesce(error_text, ''), '[0-9]+', '#', 'g') AS template,
  count(*) AS responses, min(ts) AS first_ts, max(ts) AS last_ts,
  rank() OVER (ORDER BY count(*) DESC) AS cause_rank
FROM classified_responses
WHERE outcome <> 'success'
GROUP BY 1, 2, 3
