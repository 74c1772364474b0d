-- Each response once, decoded and with its outcome.
-- uses: json_members
SELECT DISTINCT request_id, ts, received_at, http_status, t.text IS NOT NULL AS parsed,
  r.string AS result_text, e.string AS error_text,
  CASE WHEN http_status BETWEEN 200 AND 299 AND json_type(document) <> 'NULL'
    THEN CASE WHEN r.string = 'success' THEN 'success' ELSE 'error' END
    ELSE 'connectionError' END AS outcome
FROM delivery_responses
LEFT JOIN json_texts t ON t.text = body
LEFT JOIN json_members r ON r.text = body AND r.name = 'result'
LEFT JOIN json_members e ON e.text = body AND e.name = 'error'
