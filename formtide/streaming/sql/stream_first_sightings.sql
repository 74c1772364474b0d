-- The stream ends with the same rows as the batch job.
-- uses: first_sightings
FROM first_sightings
