-- The status of every post.
-- uses: gated_records
SELECT post_id, coalesce(defect, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END) AS status,
  violations, g.email, g.service
FROM post_members LEFT JOIN gated_records g ON channel = 'post' AND record_id = post_id
