-- Loads whose first request was rejected, with their first accepted one.
-- uses: gated_requests
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY ts, request_id) AS place,
    count(*) OVER (PARTITION BY load_id) AS total
  FROM gated_requests
), recoveries AS (
  FROM numbered WHERE accepted QUALIFY place = min(place) OVER (PARTITION BY load_id)
)
SELECT load_id, f.violations AS first_violations,
  coalesce(r.place - 1, f.total) AS rejected_attempts, r.request_id AS recovered_id,
  (epoch_us(r.ts) - epoch_us(f.ts)) / 1e6 AS seconds_to_recover,
  CASE WHEN r.accepted THEN concat_ws(',',
    CASE WHEN f.name <> r.name THEN 'name' END,
    CASE WHEN f.email <> r.email THEN 'email' END,
    CASE WHEN f.phone <> r.phone THEN 'phone' END,
    CASE WHEN f.service <> r.service THEN 'service' END,
    CASE WHEN f.message <> r.message THEN 'message' END) END AS changed_fields
FROM numbered f LEFT JOIN recoveries r USING (load_id)
WHERE f.place = 1 AND NOT f.accepted
