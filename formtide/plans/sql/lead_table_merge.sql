-- One lead per address, from the accepted records of all channels.
-- uses: gated_records
SELECT lower(g.email) AS email, last(g.name ORDER BY received_at, channel, record_id) AS name,
  last(g.phone ORDER BY received_at, channel, record_id) FILTER (regexp_matches(g.phone, '[0-9]'))
    AS phone,
  count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen,
  string_agg(DISTINCT service, ',' ORDER BY service) AS services,
  string_agg(DISTINCT channel, ',' ORDER BY channel) AS channels
FROM gated_records g
WHERE accepted
GROUP BY lower(g.email)
