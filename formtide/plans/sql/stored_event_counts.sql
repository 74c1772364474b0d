-- What an event table filed by day must hold, whatever its files: per day, rows and filled values.
SELECT timezone('UTC', ts)::DATE AS event_day, count(*) AS stored_rows,
  count(DISTINCT event_id) AS distinct_events,
  count(DISTINCT timezone('UTC', received_at)::DATE) AS arrival_days,
  count(event_id) + count(user_id) + count(load_id) + count(ts) + count(received_at) + count(kind)
    + count(item) + count(visible) + count(y) + count(x) + count(base) AS filled_values
FROM ui_events
GROUP BY event_day
