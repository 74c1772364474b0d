-- Every request's verdict under the rules of its own release.
-- uses: declared_codes
SELECT DISTINCT request_id, release_id, violations = '' AS accepted, violations
FROM quote_requests LEFT JOIN (
  SELECT request_id, release_id,
    coalesce(string_agg(field_name || ':' || code, ',' ORDER BY pos, field_name, field_id), '')
      AS violations
  FROM declared_codes
  GROUP BY ALL
) USING (request_id, release_id)
