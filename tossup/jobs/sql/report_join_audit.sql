-- Each source's rows per contest and side, and the report's.
-- uses: comparison_report
WITH keyed AS (
    SELECT contest, side, 'market' AS source FROM newest_prices
    UNION ALL SELECT contest, side, 'odds' FROM newest_odds
    UNION ALL SELECT contest, side, 'poll' FROM latest_polls
    UNION ALL SELECT contest, side, 'model_a' FROM two_sided_model
    UNION ALL SELECT contest, side, 'model_b' FROM newest_model_b
    UNION ALL SELECT contest, side, 'report' FROM comparison_report
)
SELECT contest, side, count(*) FILTER (source = 'market') AS market_rows,
       count(*) FILTER (source = 'odds') AS odds_rows,
       count(*) FILTER (source = 'poll') AS poll_rows,
       count(*) FILTER (source = 'model_a') AS model_a_rows,
       count(*) FILTER (source = 'model_b') AS model_b_rows,
       count(*) FILTER (source = 'report') AS report_rows
FROM keyed
WHERE contest IS NOT NULL AND side IS NOT NULL
GROUP BY ALL
