-- The advisory verdict and message of every field of every request.
-- uses: field_codes
SELECT record_id AS request_id, field_name, advisory_code IS NULL AS is_valid,
  advisory_code AS code,
  CASE advisory_code WHEN 'email' THEN 'Por favor, ingrese un email válido'
    WHEN 'phone' THEN 'Por favor, ingrese un teléfono válido'
    WHEN 'required' THEN 'Este campo es obligatorio' END AS error_message
FROM field_codes
WHERE channel = 'form'
