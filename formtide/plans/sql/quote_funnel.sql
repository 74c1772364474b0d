-- Loads through the ordered stages, per device and language.
-- uses: described_loads, classified_responses
WITH saw AS (
  SELECT load_id, min(ts) AS saw_at FROM ui_events
  WHERE kind = 'intersect' AND visible AND starts_with(item, 'service-')
  GROUP BY load_id
), touched AS (
  SELECT load_id, min(ts) AS touched_at FROM field_events JOIN saw USING (load_id)
  WHERE ts >= saw_at
  GROUP BY load_id
), attempts AS (
  SELECT load_id, request_id, accepted AS passed, outcome
  FROM gated_requests g JOIN touched USING (load_id)
  LEFT JOIN classified_responses USING (request_id)
  WHERE g.ts >= touched_at
)
SELECT device, lang, count(DISTINCT load_id) AS loads,
  count(DISTINCT load_id) FILTER (saw_at IS NOT NULL) AS saw_service,
  count(DISTINCT load_id) FILTER (touched_at IS NOT NULL) AS touched_form,
  count(DISTINCT load_id) FILTER (request_id IS NOT NULL) AS attempted,
  count(DISTINCT load_id) FILTER (passed) AS accepted,
  count(DISTINCT load_id) FILTER (passed AND outcome = 'success') AS delivered
FROM described_loads
LEFT JOIN saw USING (load_id) LEFT JOIN touched USING (load_id) LEFT JOIN attempts USING (load_id)
GROUP BY ALL
