-- Between two settles, the first submit is admitted and blocks the others.
SELECT event_id, load_id, event_id = first(event_id) OVER w AS admitted,
  nullif(first(event_id) OVER w, event_id) AS blocked_by
FROM (
  SELECT *,
    count(*) FILTER (kind = 'settle') OVER (PARTITION BY load_id ORDER BY ts, event_id) AS settles
  FROM (SELECT DISTINCT * FROM ui_events)
)
WHERE kind = 'submit'
WINDOW w AS (PARTITION BY load_id, settles ORDER BY ts, event_id)
