-- The field names of each week's submissions.
WITH entries AS (
  SELECT submission_id, pos, coalesce(field_name, '') AS field_name,
    coalesce(field_value, '') AS field_value,
    date_trunc('week', timezone('UTC', min(received_at) OVER (PARTITION BY submission_id)))::DATE
      AS week_start
  FROM form_entries
), names AS (
  SELECT week_start, submission_id, field_name,
    count(DISTINCT pos) AS places, count(DISTINCT field_value) AS texts
  FROM entries
  GROUP BY ALL
)
SELECT week_start, field_name,
  field_name IN ('name', 'email', 'phone', 'service', 'message') AS is_expected,
  week_start = min(week_start) OVER (PARTITION BY field_name) AS is_new,
  count(*) AS submissions,
  count(*) / (SELECT count(DISTINCT submission_id) FROM entries e WHERE e.week_start = n.week_start)
    AS share,
  count(*) FILTER (places > 1) AS repeated, count(*) FILTER (texts > 1) AS conflicting
FROM names n
GROUP BY week_start, field_name
