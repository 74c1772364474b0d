-- Per table and day of arrival: its rows, those that have expired, and the personal values left.
-- uses: clean_records
WITH verdicts AS (
  SELECT request_id, last(verdict ORDER BY reviewed_at, review_id) AS verdict
  FROM lead_reviews GROUP BY request_id
), records AS (
  SELECT channel, record_id, received_at, coalesce(verdict = 'won', false) AS is_won,
    CASE WHEN email <> ''
      THEN '@' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      ELSE channel || record_id END AS contact
  FROM (
    SELECT channel, record_id, received_at, email FROM clean_records
    UNION ALL
    SELECT 'post', post_id, received_at, NULL FROM post_members WHERE defect IS NOT NULL
  ) LEFT JOIN verdicts ON channel = 'form' AND record_id = request_id
), horizon AS (
  SELECT max(received_at) - INTERVAL (90 * 24) HOURS AS cutoff FROM records
), judged AS (
  SELECT channel, record_id,
    bool_and(received_at < (FROM horizon) AND NOT is_won) OVER (PARTITION BY contact) AS purged
  FROM records
), stored AS (
  SELECT DISTINCT 'quote_requests' AS table_name, request_id AS row_id, 0 AS pos, received_at,
    purged, list_count([name, email, phone, service, message]) AS n_values
  FROM quote_requests JOIN judged ON channel = 'form' AND record_id = request_id
  UNION
  SELECT 'form_entries', submission_id, pos, received_at, purged, list_count([field_value])
  FROM form_entries JOIN judged ON channel = 'entries' AND record_id = submission_id
  UNION
  SELECT 'posted_payloads', post_id, 0, received_at, purged, list_count([body])
  FROM posted_payloads JOIN judged ON channel = 'post' AND record_id = post_id
  UNION
  SELECT 'field_events', event_id, 0, received_at, (received_at < (FROM horizon)) IS TRUE,
    list_count([field_value])
  FROM field_events
)
SELECT table_name, timezone('UTC', received_at)::DATE AS arrival_day, count(*) AS stored_rows,
  count(*) FILTER (purged) AS purged_rows, sum(if(purged, 0, n_values))::BIGINT AS values_left
FROM stored
GROUP BY ALL
