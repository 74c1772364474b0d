-- The last language change before each page load.
SELECT l.load_id, l.user_id, event_id AS change_id, coalesce(nullif(c.lang, ''), 'es') AS lang
FROM page_loads l LEFT JOIN language_changes c ON c.user_id = l.user_id AND c.ts < l.ts
QUALIFY row_number() OVER (PARTITION BY l.load_id ORDER BY c.ts DESC, event_id DESC) = 1
