-- The measures for which a model gave several values on one day.
-- uses: readable_dates, model_a_sides
WITH measured AS (
    SELECT 'model_a' AS source, state, branch, modeldate AS text, measure, contest, value
    FROM (UNPIVOT model_a_runs ON COLUMNS('^(win|vote).*') INTO NAME measure VALUE value)
    JOIN (SELECT DISTINCT state, contest FROM model_a_sides) USING (state)
    UNION ALL
    SELECT 'model_b', state, NULL, date, measure, contest, value
    FROM (UNPIVOT model_b_runs ON COLUMNS('^(projected|dem)_.*') INTO NAME measure VALUE value)
    LEFT JOIN contest_codes ON code = state
)
SELECT source, state, branch, day, measure, contest, count(DISTINCT value + 0) AS versions,
       min(value + 0) AS low_value, max(value + 0) AS high_value, high_value - low_value AS spread
FROM measured JOIN readable_dates USING (text)
WHERE state IS NOT NULL AND day IS NOT NULL AND isfinite(value)
GROUP BY source, state, branch, day, measure, contest
HAVING versions > 1
