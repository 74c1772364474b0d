-- Requests whose option showed the label of another service.
-- uses: gated_requests, option_labels
SELECT request_id, g.release_id, g.lang, service,
  label_key[length('serviceOptions.') + 1:] AS intended_service, label AS shown_label
FROM gated_requests g
JOIN option_labels o ON o.release_id = g.release_id AND o.lang = g.lang AND code = service
WHERE service <> ''
QUALIFY pos = min(pos) OVER (PARTITION BY request_id)
  AND starts_with(label_key, 'serviceOptions.') AND intended_service <> service
