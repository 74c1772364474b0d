-- Cards offered, seen and followed by a request, per service.
-- uses: service_choices, gated_requests
WITH pairs AS (
  SELECT load_id, code AS service, (
      SELECT min(ts) FROM ui_events e
      WHERE e.load_id = l.load_id AND kind = 'intersect' AND visible AND item = 'service-' || pos
    ) AS seen_at, (
      SELECT max(ts) FROM gated_requests g
      WHERE g.load_id = l.load_id AND accepted AND g.service = code
    ) AS requested_at
  FROM (SELECT DISTINCT load_id, release_id FROM page_loads) l
  JOIN service_cards USING (release_id) JOIN service_choices USING (release_id, pos)
  WHERE code IS NOT NULL
)
SELECT service, count(*) AS offered, count(seen_at) AS seen,
  count(*) FILTER (requested_at >= seen_at) AS requested_after,
  count(requested_at) - requested_after AS requested_otherwise,
  requested_after / nullif(seen, 0) AS conversion
FROM pairs
GROUP BY service
