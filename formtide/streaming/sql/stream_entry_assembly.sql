-- One raw record per submission.
-- uses: assembled_entries
FROM assembled_entries
