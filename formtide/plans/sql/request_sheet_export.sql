-- Accepted records by service, week, sheet and row, with an apostrophe before a possible formula.
-- uses: gated_records
SELECT channel, record_id, service, week_start,
  (earlier // 50000 + 1)::INT AS sheet_no, (earlier % 50000 + 1)::INT AS row_no, received_at,
  regexp_replace(name, '^([-=+@\t\n])', '''\1') AS name,
  regexp_replace(email, '^([-=+@\t\n])', '''\1') AS email,
  regexp_replace(phone, '^([-=+@\t\n])', '''\1') AS phone,
  regexp_replace(message, '^([-=+@\t\n])', '''\1') AS message
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY service, week_start ORDER BY received_at, channel, record_id
    ) - 1 AS earlier
  FROM (
    SELECT *, date_trunc('week', timezone('UTC', received_at))::DATE AS week_start
    FROM gated_records WHERE accepted
  )
)
