-- Whether each request's service is offered by its release.
-- uses: service_choices
SELECT request_id, service,
  CASE WHEN service = '' THEN 'empty' WHEN min(pos) IS NOT NULL THEN 'offered'
    WHEN service IN (SELECT code FROM service_choices) THEN 'other_release'
    ELSE 'unknown' END AS status,
  min(pos) AS option_pos
FROM (SELECT request_id, release_id, coalesce(service, '') AS service FROM quote_requests) q
LEFT JOIN service_choices c ON c.release_id = q.release_id AND code = service AND code <> ''
GROUP BY request_id, service
