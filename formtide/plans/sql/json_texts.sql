-- The stored texts that are strict JSON. DuckDB alone would also take trailing commas and NaN.
SELECT text, try_cast(text AS JSON) AS document
FROM (
  SELECT body AS text FROM delivery_responses
  UNION SELECT body FROM posted_payloads
  UNION SELECT bundle FROM locale_bundles
)
WHERE json_valid(text)
  AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
