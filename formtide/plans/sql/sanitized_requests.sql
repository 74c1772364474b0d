-- Every request's cleaned values, and whether cleaning changed any.
-- uses: clean_records
SELECT DISTINCT request_id, c.name, c.email, c.phone, c.service, c.message,
  [c.name, c.email, c.phone, c.service, c.message]
    <> [coalesce(value, '') FOR value IN [q.name, q.email, q.phone, q.service, q.message]]
    AS changed
FROM quote_requests q JOIN clean_records c ON channel = 'form' AND record_id = request_id
