-- Each release's conversion against the one before, over the days and devices that both have.
-- uses: response_outcomes
WITH strata AS (
  SELECT release_id, timezone('UTC', ts)::DATE AS load_day, device, count(*) AS n,
    avg((load_id IN (
      SELECT load_id FROM quote_requests JOIN response_outcomes USING (request_id)
      WHERE outcome = 'success'
    ))::INT) AS p
  FROM (SELECT DISTINCT * FROM page_loads)
  GROUP BY 1, 2, 3
), pairs AS (
  SELECT release_id, lag(release_id) OVER (ORDER BY release_id) AS previous_release
  FROM (SELECT DISTINCT release_id FROM form_fields)
  QUALIFY previous_release IS NOT NULL
), shared AS (
  SELECT release_id, a.n, a.p, b.n AS m, b.p AS q, (a.n * a.p + m * q) / (a.n + m) AS r,
    a.n * m / (a.n + m) AS w
  FROM pairs JOIN strata a USING (release_id)
  JOIN (SELECT * RENAME (release_id AS previous_release) FROM strata) b
    USING (previous_release, load_day)
  WHERE a.device IS NOT DISTINCT FROM b.device
)
SELECT release_id, previous_release, coalesce(sum(n), 0)::BIGINT AS loads,
  coalesce(sum(m), 0)::BIGINT AS previous_loads, sum(w * p) / sum(w) AS conversion,
  sum(w * q) / sum(w) AS previous_conversion, conversion / nullif(previous_conversion, 0) AS lift,
  sqrt(sum(w * r * (1 - r) * (n + m) / (n + m - 1))) / sum(w) AS std_error,
  (std_error > 0 AND abs(conversion - previous_conversion) > 1.96 * std_error) IS TRUE
    AS significant
FROM pairs LEFT JOIN shared USING (release_id)
GROUP BY release_id, previous_release
