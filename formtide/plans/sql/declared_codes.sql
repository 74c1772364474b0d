-- Every field of every quote request under the declared rule of every release.
-- uses: field_codes
SELECT record_id AS request_id, release_id, field_id, pos, field_name,
  CASE WHEN value = '' THEN CASE WHEN is_required THEN 'required' END
    WHEN units < min_length THEN 'too_short'
    WHEN units > max_length THEN 'too_long'
    WHEN control_type = 'email' AND NOT is_address THEN 'type_mismatch'
    WHEN NOT try(regexp_full_match(value, replace(value_pattern, '\s', '{WS}'))) THEN 'pattern'
    WHEN control_type = 'select'
      AND list_contains([choice.code FOR choice IN choices], value) IS NOT TRUE THEN 'domain'
  END AS code
FROM field_codes JOIN form_fields USING (field_name)
WHERE channel = 'form'
