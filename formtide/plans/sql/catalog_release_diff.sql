-- The texts that differ from one release to the next.
-- uses: catalog_publish
WITH keys AS (
  SELECT DISTINCT s.release_id, lang, label_key, previous_release
  FROM (
    SELECT a.release_id, max(b.release_id) AS previous_release
    FROM locale_bundles a JOIN locale_bundles b ON b.release_id < a.release_id
    GROUP BY ALL
  ) s JOIN catalog_publish c ON c.release_id IN (s.release_id, previous_release)
)
SELECT k.*,
  CASE WHEN o.pos IS NULL THEN 'added' WHEN n.pos IS NULL THEN 'removed'
    WHEN o.label_text <> n.label_text THEN 'reworded'
    WHEN o.pos <> n.pos THEN 'moved' END AS change_type,
  o.label_text AS old_text, n.label_text AS new_text, o.pos AS old_pos, n.pos AS new_pos
FROM keys k
LEFT JOIN catalog_publish o
  ON o.release_id = previous_release AND o.lang = k.lang AND o.label_key = k.label_key
LEFT JOIN catalog_publish n
  ON n.release_id = k.release_id AND n.lang = k.lang AND n.label_key = k.label_key
WHERE change_type IS NOT NULL
