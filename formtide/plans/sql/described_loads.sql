-- Each page load once, with its language, its channel and whether it has an accepted request.
-- uses: gated_requests
SELECT DISTINCT load_id, user_id, ts, release_id, coalesce(device, 'unknown') AS device,
  CASE WHEN NOT has_selector THEN 'en' ELSE coalesce(nullif(stored_lang, ''), 'es') END AS lang,
  coalesce(nullif(lower(regexp_extract(referrer, '^[hH][tT][tT][pP][sS]?://([^/:?#]*)', 1)), ''),
    '(direct)') AS channel,
  load_id IN (SELECT load_id FROM gated_requests WHERE accepted) AS converted
FROM page_loads
