-- Every assembled submission, cleaned and judged.
-- uses: gated_records
SELECT record_id AS submission_id, name, email, phone, service, message, accepted, violations
FROM gated_records
WHERE channel = 'entries'
