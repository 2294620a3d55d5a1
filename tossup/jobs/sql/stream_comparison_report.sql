-- The stream ends where the batch job does.
-- uses: comparison_report
SELECT * FROM comparison_report
