-- Accepted requests, and those among them with a warning, per language and service.
-- uses: gated_requests
SELECT lang, service, lang IN ('es', 'en') AS standard_lang,
  count(*) AS accepted, count(*) FILTER (warned) AS warned
FROM gated_requests
WHERE accepted
GROUP BY ALL
