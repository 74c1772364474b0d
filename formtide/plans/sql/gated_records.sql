-- Cleaned records of all channels, with their violations and whether any field shows a warning.
-- uses: field_codes
SELECT *, violations = '' AS accepted
FROM clean_records JOIN (
  SELECT channel, record_id, bool_or(advisory_code IS NOT NULL) AS warned,
    coalesce(string_agg(field_name || ':' || blocking_code, ',' ORDER BY field_no), '')
      AS violations
  FROM field_codes
  GROUP BY ALL
) USING (channel, record_id)
