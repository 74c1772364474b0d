-- Uncommon domains within two edits of a common one.
-- uses: gated_requests
WITH domains AS (
  SELECT lower(split_part(email, '@', 2)) AS domain, count(*) AS requests,
    count(*) * 50 >= sum(count(*)) OVER () AS is_common
  FROM gated_requests
  WHERE accepted
  GROUP BY 1
)
SELECT rare.domain, common.domain AS suggestion,
  levenshtein(rare.domain, common.domain)::INT AS distance, rare.requests
FROM domains rare JOIN domains common ON common.is_common AND NOT rare.is_common
WHERE distance <= 2
QUALIFY row_number() OVER (
  PARTITION BY rare.domain ORDER BY distance, common.requests DESC, common.domain) = 1
