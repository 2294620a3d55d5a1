-- Runs of days with model A ten points or more from the market.
-- uses: daily_comparison
WITH apart AS (
    SELECT contest, day, abs(model_a_minus_market) AS gap,
           if(model_a_minus_market > 0, 'model_higher', 'market_higher') AS direction,
           day - row_number() OVER (PARTITION BY contest, direction ORDER BY day)::INT AS spell
    FROM daily_comparison
    WHERE abs(model_a_minus_market) >= 0.1::DOUBLE
)
SELECT contest, min(day) AS first_day, max(day) AS last_day, direction, count(*)::INT AS days,
       max(gap) AS peak_gap, max(day) = (SELECT max(day) FROM daily_comparison) AS still_open
FROM apart
GROUP BY contest, direction, spell
