-- Loads by their last field and open errors, and those that sent nothing.
-- uses: last_edits
SELECT last_field, open_errors, count(*) AS loads,
  count(*) FILTER (load_id NOT IN (SELECT load_id FROM quote_requests)) AS abandoned,
  avg((load_id NOT IN (SELECT load_id FROM quote_requests))::INT) AS abandon_rate
FROM (
  SELECT load_id, last(field_name ORDER BY ts, event_id) AS last_field,
    coalesce(string_agg(
      field_name, ',' ORDER BY list_position(['name', 'email', 'phone', 'service'], field_name)
    ) FILTER (in_error), '') AS open_errors
  FROM last_edits
  GROUP BY load_id
)
GROUP BY last_field, open_errors
