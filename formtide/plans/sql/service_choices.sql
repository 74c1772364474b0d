-- The options of each release's service field, numbered from 0.
SELECT release_id, (generate_subscripts(choices, 1) - 1)::INT AS pos,
  unnest(choices).code AS code, unnest(choices).label AS label
FROM (
  FROM form_fields WHERE field_name = 'service'
  QUALIFY field_id = max(field_id) OVER (PARTITION BY release_id)
)
