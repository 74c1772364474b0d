-- One text per release, language and dotted key.
-- uses: bundle_leaves
SELECT release_id, lang, label_key, label_text, pos
FROM bundle_leaves
QUALIFY row_number() OVER (PARTITION BY release_id, lang, label_key ORDER BY place DESC) = 1
