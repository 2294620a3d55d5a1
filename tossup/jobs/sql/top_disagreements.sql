-- The ten widest gaps per day and pair of sources.
-- uses: daily_comparison
SELECT day, pair,
       row_number() OVER (PARTITION BY day, pair ORDER BY abs(gap) DESC, contest)::INT AS place,
       contest, gap
FROM daily_comparison UNPIVOT (gap FOR pair IN
    (odds_minus_market, model_a_minus_market, model_a_minus_odds, model_a_minus_model_b))
QUALIFY place <= 10
