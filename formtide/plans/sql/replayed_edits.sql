-- A field is in error if it had an invalid blur since its last valid value.
WITH edits AS (
  SELECT DISTINCT event_id, load_id, field_name, ts, kind,
    regexp_replace(coalesce(field_value, ''), '^[{WS}]+|[{WS}]+$|[\r\n]', '', 'g')
      AS value
  FROM field_events
  WHERE kind IN ('input', 'blur') AND field_name IN ('name', 'email', 'phone', 'service', 'message')
), coded AS (
  SELECT *,
    CASE WHEN value = ''
        THEN CASE WHEN field_name IN ('name', 'email', 'service') THEN 'required' END
      WHEN field_name = 'email' AND (regexp_matches(value, '[{WS}]')
        OR NOT regexp_full_match(value, '[^@]+@[^@]+\.[^@]+')) THEN 'email'
      WHEN field_name = 'phone' AND NOT regexp_full_match(value, '\+?[0-9(){WS}-]{10,}')
        THEN 'phone' END AS code
  FROM edits
), stretches AS (
  SELECT *, count(*) FILTER (code IS NULL) OVER (
      PARTITION BY load_id, field_name ORDER BY ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stretch
  FROM coded
)
SELECT event_id, load_id, field_name, ts, kind, stretch,
  bool_or(kind = 'blur') OVER (PARTITION BY load_id, field_name, stretch ORDER BY ts, event_id)
    AS checked,
  CASE WHEN checked THEN code END AS error_code, error_code IS NOT NULL AS in_error
FROM stretches
