-- Usable and unusable events per day and kind.
SELECT timezone('UTC', ts)::DATE AS event_day, kind,
  count(*) FILTER (usable) AS archived, count(*) FILTER (usable IS NOT TRUE) AS quarantined
FROM (
  SELECT DISTINCT *,
    CASE kind WHEN 'scroll' THEN isfinite(y)
      WHEN 'intersect' THEN item IS NOT NULL AND visible IS NOT NULL
      WHEN 'nav' THEN item IS NOT NULL
      WHEN 'down' THEN x IS NOT NULL AND base IS NOT NULL
      WHEN 'move' THEN x IS NOT NULL
      ELSE kind IN ('up', 'leave', 'submit', 'settle') END AS usable
  FROM ui_events
)
GROUP BY ALL
