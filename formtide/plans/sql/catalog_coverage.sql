-- Missing, blank and untranslated texts, with the loads exposed to them.
-- uses: catalog_publish, described_loads
SELECT DISTINCT b.release_id, b.lang, expected.label_key,
  CASE WHEN own.label_text IS NULL THEN 'missing'
    WHEN regexp_full_match(own.label_text, '[{WS}]*') THEN 'blank'
    WHEN b.lang <> 'es' AND own.label_text = spanish.label_text THEN 'untranslated' END AS problem,
  (SELECT count(*) FROM described_loads l WHERE l.release_id = b.release_id AND l.lang = b.lang)
    AS loads
FROM locale_bundles b
JOIN catalog_publish expected ON expected.release_id = b.release_id
LEFT JOIN catalog_publish own ON own.release_id = b.release_id AND own.lang = b.lang
  AND own.label_key = expected.label_key
LEFT JOIN catalog_publish spanish ON spanish.release_id = b.release_id AND spanish.lang = 'es'
  AND spanish.label_key = expected.label_key
WHERE problem IS NOT NULL
