-- Spells of error per field and opening code.
-- uses: replayed_edits
SELECT field_name, opening_code AS error_code, count(*) AS spells, count(fixed_by) AS fixed_spells,
  count(*) FILTER (fixed_by = 'input') AS fixed_by_typing, avg(seconds) AS mean_seconds
FROM (
  SELECT field_name, first(error_code ORDER BY ts, event_id) AS opening_code,
    max(kind) FILTER (NOT in_error) AS fixed_by,
    (epoch_us(max(ts) FILTER (NOT in_error)) - epoch_us(min(ts))) / 1e6 AS seconds
  FROM replayed_edits
  WHERE checked
  GROUP BY load_id, field_name, stretch
  HAVING bool_or(in_error)
)
GROUP BY ALL
