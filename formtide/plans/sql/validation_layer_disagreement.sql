-- Requests per field, blocking code and advisory code.
-- uses: field_codes
SELECT field_name, coalesce(c.blocking_code, 'ok') AS blocking_code,
  coalesce(c.advisory_code, 'ok') AS advisory_code,
  CASE WHEN (c.blocking_code IS NULL) = (c.advisory_code IS NULL) THEN 'agree'
    WHEN c.advisory_code IS NULL THEN 'blocked_only' ELSE 'warned_only' END AS relation,
  count(*) AS requests, count(*) / (SELECT count(DISTINCT request_id) FROM quote_requests) AS share,
  min(record_id) AS example_id
FROM field_codes c
WHERE channel = 'form'
GROUP BY field_name, c.blocking_code, c.advisory_code
