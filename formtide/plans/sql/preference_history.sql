-- Each user's runs of changes to the same language.
WITH choices AS (
  SELECT DISTINCT user_id, ts, event_id, coalesce(nullif(lang, ''), 'es') AS lang
  FROM language_changes WHERE user_id IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS place,
    row_number() OVER (PARTITION BY user_id, lang ORDER BY ts, event_id) AS place_in_lang
  FROM choices
), runs AS (
  SELECT user_id, lang, min(place) AS first_place, min(ts) AS valid_from, count(*) AS changes
  FROM numbered
  GROUP BY user_id, lang, place - place_in_lang
)
SELECT user_id, row_number() OVER w AS period_no, lang, lag(lang) OVER w AS previous_lang,
  valid_from, lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current, changes
FROM runs
WINDOW w AS (PARTITION BY user_id ORDER BY first_place)
