-- Each user's latest language change.
SELECT user_id, event_id, ts AS changed_at, lang, coalesce(nullif(lang, ''), 'es') AS effective_lang
FROM language_changes
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
