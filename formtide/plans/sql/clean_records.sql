-- The five fields of every record of the three channels, as a browser would clean them.
-- uses: assembled_entries, post_members
SELECT channel, record_id,
  regexp_replace(coalesce(name, ''), '[\r\n]', '', 'g') AS name,
  regexp_replace(coalesce(email, ''), '^[\t\n\f\r ]+|[\t\n\f\r ]+$|[\r\n]', '', 'g') AS email,
  regexp_replace(coalesce(phone, ''), '[\r\n]', '', 'g') AS phone,
  coalesce(service, '') AS service,
  regexp_replace(coalesce(message, ''), '\r\n?', chr(10), 'g') AS message,
  received_at
FROM (
  SELECT DISTINCT 'form' AS channel, request_id AS record_id, received_at,
    name, email, phone, service, message
  FROM quote_requests
  UNION ALL
  SELECT 'entries', submission_id, last_received, name, email, phone, service, message
  FROM assembled_entries
  UNION ALL
  SELECT 'post', post_id, received_at, name, email, phone, service, message
  FROM post_members WHERE defect IS NULL
)
