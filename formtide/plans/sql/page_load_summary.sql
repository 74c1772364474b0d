-- What happened in each page load.
-- uses: scroll_flags, drag_positions, submit_admission, last_edits, gated_requests
SELECT load_id, timezone('UTC', ts)::DATE AS load_day,
  (SELECT max(y) FROM scroll_flags WHERE load_id = l.load_id) AS max_y,
  (SELECT count(*) FROM scroll_flags WHERE load_id = l.load_id AND advancing) AS advancing_samples,
  (SELECT count(DISTINCT item) FROM ui_events
    WHERE load_id = l.load_id AND kind = 'intersect' AND visible) AS items_seen,
  (SELECT count(*) FROM drag_positions WHERE load_id = l.load_id) AS drag_moves,
  (SELECT count(*) FROM submit_admission WHERE load_id = l.load_id AND admitted)
    AS admitted_submits,
  (SELECT count(*) FROM submit_admission WHERE load_id = l.load_id AND NOT admitted)
    AS suppressed_submits,
  (SELECT count(*) FROM last_edits WHERE load_id = l.load_id AND in_error) AS fields_in_error,
  (SELECT count(*) FROM gated_requests WHERE load_id = l.load_id) AS requests,
  (SELECT count(*) FROM gated_requests WHERE load_id = l.load_id AND accepted) AS accepted_requests
FROM (SELECT DISTINCT load_id, ts FROM page_loads) l
