-- Activity and conversion of each weekly cohort in each later week.
-- uses: described_loads
WITH visits AS (
  SELECT user_id, converted, date_trunc('week', timezone('UTC', ts))::DATE AS week,
    min(week) OVER (PARTITION BY user_id) AS cohort_week, max(week) OVER () AS last_week
  FROM described_loads WHERE user_id IS NOT NULL
)
SELECT cohort_week, week_offset, count(DISTINCT user_id) AS cohort_users,
  count(DISTINCT user_id) FILTER (week = cohort_week + 7 * week_offset) AS active_users,
  active_users / cohort_users AS retention,
  count(DISTINCT user_id) FILTER (converted AND week <= cohort_week + 7 * week_offset)
    AS converted_users
FROM (
  SELECT *, unnest(generate_series(0, (last_week - cohort_week) // 7))::INT AS week_offset
  FROM visits
)
GROUP BY cohort_week, week_offset
