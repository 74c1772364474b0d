-- Each admitted submit, the first settle after it, and the submits that it blocked.
-- uses: submit_admission
SELECT DISTINCT load_id, event_id, ts AS locked_at, (
    SELECT epoch_us(min(s.ts)) - epoch_us(e.ts) FROM ui_events s
    WHERE s.kind = 'settle' AND s.load_id = e.load_id AND (s.ts, s.event_id) > (e.ts, e.event_id)
  ) / 1e6 AS seconds,
  (SELECT count(*) FROM submit_admission WHERE blocked_by = e.event_id) AS suppressed_submits
FROM ui_events e JOIN submit_admission USING (load_id, event_id)
WHERE admitted
