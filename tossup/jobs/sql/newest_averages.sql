-- The newest average per contest and main side.
-- uses: labeled_averages
SELECT DISTINCT ON (contest, side) *
FROM labeled_averages
WHERE contest IS NOT NULL AND side IS NOT NULL
ORDER BY average_date DESC, pct_estimate DESC, pct_trend_adjusted DESC
