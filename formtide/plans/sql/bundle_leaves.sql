-- The string leaves of each bundle. A repeated name keeps its first place and its last value.
-- uses: json_texts
WITH RECURSIVE members AS (
  SELECT release_id, lang, []::VARCHAR[] AS path, []::UBIGINT[] AS place, document AS value
  FROM locale_bundles JOIN json_texts ON text = bundle
  WHERE json_type(document) = 'OBJECT'
  QUALIFY bundle_id = max(bundle_id) OVER (PARTITION BY release_id, lang)
  UNION ALL
  SELECT release_id, lang, list_append(members.path, child.key), list_append(place, min(child.id)),
    last(child.value ORDER BY child.id)
  FROM members, json_each(members.value) AS child
  WHERE json_type(members.value) = 'OBJECT'
  GROUP BY release_id, lang, members.path, place, child.key
)
SELECT release_id, lang, path[:-2] AS parent, place, array_to_string(path, '.') AS label_key,
  value ->> '$' AS label_text,
  (row_number() OVER (PARTITION BY release_id, lang, path[:-2] ORDER BY place) - 1)::INT AS pos
FROM members
WHERE json_type(value) = 'VARCHAR' AND len(path) > 0
