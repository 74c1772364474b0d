-- Each user's latest language change.
-- uses: language_preference_upsert
SELECT user_id, event_id, changed_at, lang FROM language_preference_upsert
