-- Each post's raw fields, and what keeps its body from being a record, if anything.
-- uses: json_members
SELECT post_id, received_at,
  CASE WHEN any_value(document) IS NULL THEN 'malformed'
    WHEN json_type(any_value(document)) <> 'OBJECT' THEN 'not_object'
    WHEN bool_or(m.type NOT IN ('VARCHAR', 'NULL')) THEN 'wrong_type' END AS defect,
  max(string) FILTER (m.name = 'name') AS name,
  max(string) FILTER (m.name = 'email') AS email,
  max(string) FILTER (m.name = 'phone') AS phone,
  max(string) FILTER (m.name = 'service') AS service,
  max(string) FILTER (m.name = 'message') AS message
FROM posted_payloads
LEFT JOIN json_texts t ON t.text = body
LEFT JOIN json_members m
  ON m.text = body AND m.name IN ('name', 'email', 'phone', 'service', 'message')
GROUP BY post_id, received_at
