-- Every response, decoded and classified.
-- uses: classified_responses
SELECT request_id, parsed, result_text, error_text, outcome FROM classified_responses
