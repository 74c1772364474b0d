-- Every request with its verdict and, if it is accepted, the JSON that a browser would post.
-- uses: gated_requests
SELECT request_id, accepted, violations,
  CASE WHEN accepted THEN array_to_string([
    CASE WHEN starts_with(piece, '\u') THEN lower(piece) ELSE piece END
    FOR piece IN regexp_extract_all(
      to_json(struct_pack(name, email, phone, service, message))::VARCHAR, '\\u....|\\.|[^\\]+')
  ], '') END AS payload
FROM gated_requests
