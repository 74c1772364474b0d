-- Each field's state after every input and blur.
-- uses: replayed_edits
SELECT event_id, load_id, field_name, checked, error_code, in_error FROM replayed_edits
