-- Every feed's labels, repaired and looked up in the market.
-- uses: market_prices, model_a_sides, odds_cells
WITH polled AS (
    SELECT 'polls' AS feed, state FROM polls UNION ALL SELECT 'averages', state FROM poll_averages
), repaired AS (
    SELECT feed, state, replace(replace(replace(state, 'Maine CD-1', 'ME-01'), 'Maine CD-2',
           'ME-02'),
                                'Nebraska CD-2', 'NE-02') AS contest, 1 AS copies
    FROM polled
    UNION ALL SELECT 'model_a', state, contest, 1 FROM model_a_sides WHERE role = 'inc'
    UNION ALL SELECT 'model_b', state, contest, 1 FROM model_b_runs
    LEFT JOIN contest_codes ON code = state
    UNION ALL SELECT 'odds', state, contest, copies FROM odds_cells WHERE venue_pos = 1
)
SELECT feed, state AS raw_label, contest, sum(copies)::BIGINT AS row_count,
       coalesce(contest IN (SELECT contest FROM market_prices), false) AS in_market
FROM repaired
WHERE state IS NOT NULL
GROUP BY feed, state, contest
