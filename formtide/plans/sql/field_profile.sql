-- Counts and length percentiles of the raw values of each field.
WITH measured AS (
  SELECT field_name, request_id, value, regexp_full_match(value, '[{WS}]+') AS is_blank,
    nullif(length(regexp_replace(value, '[\x{10000}-\x{10FFFF}]', '..', 'g')), 0) AS units
  FROM (SELECT DISTINCT * FROM quote_requests)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (name, email, phone, service, message))
)
SELECT field_name, count(request_id) AS requests,
  count(request_id) FILTER (value IS NULL) AS null_values,
  count(*) FILTER (value = '') AS empty_values, count(*) FILTER (is_blank) AS blank_values,
  count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_values,
  count(DISTINCT nullif(value, '')) AS distinct_values,
  list(units ORDER BY units)[(count(units) + 1) // 2] AS median_length,
  list(units ORDER BY units)[(count(units) * 99 + 99) // 100] AS p99_length,
  max(units) AS max_length
FROM unnest(['name', 'email', 'phone', 'service', 'message']) AS fields(field_name)
LEFT JOIN measured USING (field_name)
GROUP BY field_name
