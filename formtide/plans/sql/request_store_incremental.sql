-- What the daily store of accepted requests holds once all have arrived.
-- uses: gated_requests
SELECT request_day, service, count(*) AS stored,
  count(*) FILTER (timezone('UTC', received_at)::DATE > request_day) AS stored_late,
  max(received_at) AS last_received
FROM gated_requests
WHERE accepted
GROUP BY ALL
