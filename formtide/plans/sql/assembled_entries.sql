-- One raw record per submission; of a repeated name, the greatest position wins.
SELECT submission_id,
  coalesce(last(field_value ORDER BY pos) FILTER (field_name = 'name'), '') AS name,
  coalesce(last(field_value ORDER BY pos) FILTER (field_name = 'email'), '') AS email,
  coalesce(last(field_value ORDER BY pos) FILTER (field_name = 'phone'), '') AS phone,
  coalesce(last(field_value ORDER BY pos) FILTER (field_name = 'service'), '') AS service,
  coalesce(last(field_value ORDER BY pos) FILTER (field_name = 'message'), '') AS message,
  max(received_at) AS last_received
FROM form_entries
GROUP BY submission_id
