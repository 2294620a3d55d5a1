-- Counted shares against the models' intervals.
-- uses: model_a_sides
WITH intervals AS (
    SELECT 'model_a' AS source, contest, model_date AS day, voteshare_lo AS low,
           voteshare_hi AS high,
           dem_pct AS actual
    FROM model_a_sides JOIN outcomes USING (contest)
    WHERE role = 'chal' AND side = 'Belvane' AND branch = 'President' AND model_date IS NOT NULL
    UNION
    SELECT 'model_b', contest, day, projected_vote_low, projected_vote_high,
           dem_pct / nullif(dem_pct + rep_pct, 0)
    FROM model_b_runs
    JOIN contest_codes ON code = state
    JOIN outcomes USING (contest)
    JOIN readable_dates ON text = date
)
SELECT source, day, count(*) AS intervals, count(*) FILTER (actual < low) AS below,
       count(*) FILTER (actual > high) AS above, avg((actual BETWEEN low AND high)::INT) AS coverage
FROM intervals
WHERE low <= high AND NOT (isnan(low) OR isnan(high) OR isnan(actual))
GROUP BY ALL
