-- The service options of each release and language, labelled by position.
-- uses: service_choices, catalog_publish
SELECT release_id, lang, pos, code, coalesce(label_text, label) AS label, label_key
FROM service_choices
JOIN (SELECT DISTINCT release_id, lang FROM catalog_publish) USING (release_id)
LEFT JOIN (
  SELECT release_id, lang, 0 AS pos, label_key, label_text
  FROM catalog_publish WHERE label_key = 'formPlaceholders.selectService'
  UNION ALL
  SELECT release_id, lang, pos + 1, label_key, label_text
  FROM bundle_leaves WHERE parent = ['serviceOptions']
) USING (release_id, lang, pos)
