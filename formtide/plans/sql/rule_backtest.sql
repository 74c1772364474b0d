-- Every release's verdicts on all requests, against those of the standard form.
-- uses: declared_codes, gated_requests
WITH trials AS (
  SELECT r.release_id, g.request_id, g.accepted AS by_standard,
    NOT EXISTS (
      FROM declared_codes d
      WHERE d.request_id = g.request_id AND d.release_id = r.release_id AND code IS NOT NULL
    ) AS by_release
  FROM (SELECT DISTINCT release_id FROM form_fields) r LEFT JOIN gated_requests g ON true
)
SELECT release_id, count(request_id) AS requests, count(request_id) FILTER (by_release) AS accepted,
  count(*) FILTER (by_release AND NOT by_standard) AS newly_accepted,
  count(*) FILTER (by_standard AND NOT by_release) AS newly_rejected
FROM trials
GROUP BY ALL
