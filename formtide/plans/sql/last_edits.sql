-- The last edit of each field of each load.
-- uses: replayed_edits
FROM replayed_edits
QUALIFY row_number() OVER (PARTITION BY load_id, field_name ORDER BY ts DESC, event_id DESC) = 1
