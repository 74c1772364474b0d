-- Daily and rolling demand per service.
-- uses: gated_requests
WITH sent AS (FROM gated_requests WHERE accepted), counts AS (
  SELECT day AS request_day, code AS service, count(*) FILTER (sent.request_day = day) AS requests,
    count(*) FILTER (day - sent.request_day BETWEEN 0 AND 6) AS week_requests,
    count(*) FILTER (day - sent.request_day BETWEEN 7 AND 13) AS prior_week_requests
  FROM (
    SELECT day::DATE AS day,
      unnest(['oficinas', 'pisos', 'condominios', 'residencial', 'comercial', 'nieve']) AS code
    FROM (
      SELECT unnest(generate_series(min(request_day), max(request_day), INTERVAL 1 DAY)) AS day
      FROM sent
    )
  ) LEFT JOIN sent ON sent.service = code
  GROUP BY day, code
)
SELECT *, week_requests / nullif(prior_week_requests, 0) AS growth_ratio,
  (rank() OVER (PARTITION BY request_day ORDER BY week_requests DESC))::INT AS week_rank
FROM counts
