-- Logged against stored languages at page load.
-- uses: language_at_load
SELECT lang AS logged_lang, coalesce(nullif(stored_lang, ''), 'es') AS browser_lang,
  logged_lang = browser_lang AS agrees, count(*) AS loads, count(DISTINCT user_id) AS users,
  count(*) FILTER (coalesce(stored_lang, '') = '') AS empty_storage_loads,
  count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM language_at_load JOIN (SELECT DISTINCT load_id, stored_lang FROM page_loads) USING (load_id)
WHERE change_id IS NOT NULL
GROUP BY 1, 2
