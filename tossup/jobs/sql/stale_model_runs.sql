-- The greatest date as text against the latest date.
-- uses: readable_dates
WITH picks AS (
    SELECT state, branch, max(modeldate) AS text_pick, max(day) AS latest_date,
           count(DISTINCT day) AS runs
    FROM model_a_runs LEFT JOIN readable_dates ON text = modeldate
    GROUP BY ALL
)
SELECT state, branch, text_pick, day AS text_pick_date, latest_date,
       (latest_date - day)::INT AS days_stale, runs
FROM picks LEFT JOIN readable_dates ON text = text_pick
