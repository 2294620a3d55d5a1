-- Model B's daily Brier score.
-- uses: one_sided_model
WITH forecasts AS (
    SELECT contest, model_date AS day, max(model_b_prob) AS prob
    FROM one_sided_model
    WHERE side = 'Belvane' AND model_date IS NOT NULL AND model_b_prob BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT day, count(*) AS contests, avg(pow(prob - (winner = 'Belvane')::INT, 2)) AS brier_score
FROM forecasts JOIN outcomes USING (contest)
WHERE winner IS NOT NULL
GROUP BY day
