-- Every request's verdict under the standard form.
-- uses: gated_requests
SELECT request_id, accepted, violations FROM gated_requests
