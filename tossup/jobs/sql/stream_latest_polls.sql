-- The stream ends where the batch job does.
-- uses: latest_polls
SELECT * FROM latest_polls
