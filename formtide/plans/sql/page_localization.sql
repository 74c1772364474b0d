-- Every page load with the labels of its release and language.
-- uses: described_loads, option_labels
SELECT load_id, lang, texts IS NOT NULL AS supported, texts['title'] AS title,
  texts['heroButton'] AS hero_button, texts['quoteTitle'] AS quote_title,
  texts['contact.title'] AS contact_title, texts['formPlaceholders.submit'] AS submit_label,
  service_options
FROM described_loads
LEFT JOIN (
  SELECT release_id, lang, map_from_entries(list((label_key, label_text))) AS texts
  FROM catalog_publish GROUP BY ALL
) USING (release_id, lang)
LEFT JOIN (
  SELECT release_id, lang, string_agg(coalesce(label, ''), '|' ORDER BY pos) AS service_options
  FROM option_labels GROUP BY ALL
) USING (release_id, lang)
