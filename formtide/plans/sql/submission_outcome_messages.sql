-- Every request's state, and the notice for it in the sender's language.
-- uses: gated_requests, classified_responses, catalog_publish
SELECT request_id, state, s.lang, label_text AS notice, state = 'success' AS form_cleared
FROM (
  SELECT request_id, release_id, lang,
    CASE WHEN accepted THEN coalesce(outcome, 'sending') ELSE 'blocked' END AS state
  FROM gated_requests LEFT JOIN classified_responses USING (request_id)
) s
LEFT JOIN catalog_publish c ON c.release_id = s.release_id AND c.lang = s.lang
  AND label_key = 'formMessages.' || nullif(state, 'blocked')
