-- Every field of every record, with its blocking and its advisory code under the standard form.
-- uses: clean_records
WITH measured AS (
  SELECT channel, record_id, field_name, value,
    list_position(['name', 'email', 'phone', 'service', 'message'], field_name) AS field_no,
    length(regexp_replace(value, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS units,
    regexp_replace(value, '^[{WS}]+|[{WS}]+$', '', 'g') AS trimmed,
    regexp_full_match(value, '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@'
      || '[a-zA-Z0-9]([a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?'
      || '(\.[a-zA-Z0-9]([a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*') AS is_address
  FROM clean_records UNPIVOT (value FOR field_name IN (name, email, phone, service, message))
)
SELECT *,
  CASE WHEN value = '' THEN CASE WHEN field_name IN ('name', 'email', 'service') THEN 'required' END
    WHEN field_name = 'name' AND units < 2 THEN 'too_short'
    WHEN field_name = 'name' AND units > 100 THEN 'too_long'
    WHEN field_name = 'message' AND units > 500 THEN 'too_long'
    WHEN field_name = 'email' AND NOT is_address THEN 'type_mismatch'
    WHEN field_name = 'phone' AND regexp_matches(value, '[^0-9+{WS}-]') THEN 'pattern'
    WHEN field_name = 'service'
      AND value NOT IN ('oficinas', 'pisos', 'condominios', 'residencial', 'comercial', 'nieve')
      THEN 'domain' END AS blocking_code,
  CASE WHEN trimmed = ''
      THEN CASE WHEN field_name IN ('name', 'email', 'service') THEN 'required' END
    WHEN field_name = 'email' AND (regexp_matches(trimmed, '[{WS}]')
      OR NOT regexp_full_match(trimmed, '[^@]+@[^@]+\.[^@]+')) THEN 'email'
    WHEN field_name = 'phone' AND NOT regexp_full_match(trimmed, '\+?[0-9(){WS}-]{10,}')
      THEN 'phone' END AS advisory_code
FROM measured
