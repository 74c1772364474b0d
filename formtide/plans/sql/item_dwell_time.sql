-- The spells in view of each item. Reports since the same number of hidings form one spell.
WITH reports AS (
  SELECT *, count(*) FILTER (NOT visible) OVER (
      PARTITION BY load_id, item ORDER BY ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS hidings
  FROM (SELECT DISTINCT * FROM ui_events)
  WHERE kind = 'intersect' AND item IS NOT NULL AND visible IS NOT NULL
), spells AS (
  SELECT load_id, item,
    (epoch_us(min(ts) FILTER (NOT visible)) - epoch_us(min(ts))) / 1e6 AS seconds
  FROM reports
  GROUP BY load_id, item, hidings
  HAVING bool_or(visible)
)
SELECT item, count(DISTINCT load_id) AS loads, count(*) AS spells,
  count(*) - count(seconds) AS open_spells, coalesce(sum(seconds), 0) AS total_seconds,
  list(seconds ORDER BY seconds)[(count(seconds) + 1) // 2] AS median_seconds
FROM spells
GROUP BY item
