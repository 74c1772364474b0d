-- Fields left in error, and those whose message a later check of another field removed.
-- uses: last_edits
SELECT field_name, error_code, count(*) AS loads, count(*) FILTER (is_hidden) AS hidden,
  hidden / loads AS hidden_share
FROM (
  SELECT field_name, error_code, EXISTS (
      FROM replayed_edits later
      WHERE later.load_id = f.load_id AND later.checked
        AND (later.ts, later.event_id) > (f.ts, f.event_id)
    ) AS is_hidden
  FROM last_edits f
  WHERE in_error
)
GROUP BY field_name, error_code
