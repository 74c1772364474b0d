-- Scrolling and conversion per language.
-- uses: page_localization
SELECT lang, supported, count(*) AS loads, count(DISTINCT user_id) AS users,
  count(*) FILTER (load_id IN (SELECT load_id FROM ui_events WHERE kind = 'scroll'))
    AS scrolled_loads,
  count(*) FILTER (converted) AS converted_loads, converted_loads / loads AS conversion
FROM described_loads JOIN page_localization USING (load_id, lang)
GROUP BY lang, supported
