-- What the stream's sink holds once every request has arrived.
-- uses: request_intake
SELECT DISTINCT request_id, ts, accepted, violations, payload
FROM request_intake JOIN quote_requests USING (request_id)
