-- First, last and equal credit per channel.
-- uses: described_loads
SELECT channel, count(*) FILTER (place = 1) AS first_touch,
  count(*) FILTER (place = touches) AS last_touch, sum(1 / touches) AS linear_credit
FROM (
  SELECT coalesce(channel, '(none)') AS channel, count(*) OVER (PARTITION BY request_id) AS touches,
    row_number() OVER (PARTITION BY request_id ORDER BY l.ts, l.load_id) AS place
  FROM gated_requests g LEFT JOIN described_loads l
    ON l.user_id = g.user_id AND l.ts BETWEEN g.ts - INTERVAL 720 HOURS AND g.ts
  WHERE accepted
)
GROUP BY channel
