-- The first event in which each user sees each item.
SELECT user_id, item, event_id, load_id, ts AS first_ts
FROM ui_events
WHERE kind = 'intersect' AND visible AND user_id IS NOT NULL AND item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item ORDER BY ts, event_id) = 1
