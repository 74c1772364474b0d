-- Each quote request once: cleaned, judged, and with its day and language.
-- uses: gated_records
SELECT DISTINCT request_id, user_id, load_id, ts, release_id, g.* EXCLUDE (channel, record_id),
  timezone('UTC', ts)::DATE AS request_day,
  CASE WHEN NOT has_selector THEN 'en' ELSE coalesce(nullif(stored_lang, ''), 'es') END AS lang
FROM quote_requests JOIN gated_records g ON channel = 'form' AND record_id = request_id
