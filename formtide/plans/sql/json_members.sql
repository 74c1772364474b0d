-- The top-level members of each JSON object; of a repeated name, the last.
-- uses: json_texts
SELECT text, member.key AS name, member.type,
  CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END AS string
FROM json_texts, json_each(document) AS member
WHERE json_type(document) = 'OBJECT'
QUALIFY member.id = max(member.id) OVER (PARTITION BY text, member.key)
