-- The state of each field after its last edit.
-- uses: last_edits
SELECT load_id, field_name, event_id AS last_event_id, in_error, error_code FROM last_edits
