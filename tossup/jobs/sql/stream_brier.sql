-- The stream ends where the batch job does.
-- uses: brier_by_date
SELECT * FROM brier_by_date
