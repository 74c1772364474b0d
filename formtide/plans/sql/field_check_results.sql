-- Each check of each request. No value can fail two checks of one layer on the standard form.
-- uses: field_codes
SELECT request_id,
  'name:required' NOT IN blocking AS name_blocking_required,
  'name:too_short' NOT IN blocking AS name_blocking_too_short,
  'name:too_long' NOT IN blocking AS name_blocking_too_long,
  'name:required' NOT IN advisory AS name_advisory_required,
  'email:required' NOT IN blocking AS email_blocking_required,
  'email:type_mismatch' NOT IN blocking AS email_blocking_type_mismatch,
  'email:required' NOT IN advisory AS email_advisory_required,
  'email:email' NOT IN advisory AS email_advisory_email,
  'phone:pattern' NOT IN blocking AS phone_blocking_pattern,
  'phone:phone' NOT IN advisory AS phone_advisory_phone,
  'service:required' NOT IN blocking AS service_blocking_required,
  'service:domain' NOT IN blocking AS service_blocking_domain,
  'service:required' NOT IN advisory AS service_advisory_required,
  'message:too_long' NOT IN blocking AS message_blocking_too_long
FROM (
  SELECT record_id AS request_id, list(concat(field_name, ':', blocking_code)) AS blocking,
    list(concat(field_name, ':', advisory_code)) AS advisory
  FROM field_codes
  WHERE channel = 'form'
  GROUP BY record_id
)
