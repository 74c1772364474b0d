-- The least request that each accepted request can reach through shared addresses and numbers.
-- uses: gated_requests
WITH RECURSIVE contacts AS (
  SELECT request_id, lower(email) AS email,
    right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits
  FROM gated_requests WHERE accepted
), links AS (
  SELECT DISTINCT a.email AS source, b.email AS target
  FROM contacts a JOIN contacts b USING (digits)
  WHERE length(digits) = 10 AND digits <> repeat(digits[1], 10)
), reach AS (
  SELECT email, min(request_id) AS origin FROM contacts GROUP BY email
  UNION
  SELECT target, origin FROM reach JOIN links ON source = email
)
SELECT request_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM contacts JOIN (SELECT email, min(origin) AS cluster_id FROM reach GROUP BY email) USING (email)
