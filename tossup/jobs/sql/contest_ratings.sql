-- Each contest's last chances and its rating.
-- uses: daily_comparison
SELECT contest, market_prob, odds_prob, model_a_prob, model_b_prob, mean_prob,
       CASE WHEN lead > 0 THEN 'Belvane' WHEN lead < 0 THEN 'Tarwick' END AS favorite,
       CASE WHEN abs(lead) >= 45 THEN 'safe' WHEN abs(lead) >= 25 THEN 'likely'
            WHEN abs(lead) >= 10 THEN 'lean' ELSE 'toss-up' END AS rating,
       list_min(probs) < 0.5 AND list_max(probs) > 0.5 AS sources_split
FROM (
    SELECT *,
           list_filter([market_prob, odds_prob, model_a_prob, model_b_prob],
               lambda p: p IS NOT NULL)
               AS probs,
           (coalesce(market_prob, 0) + coalesce(odds_prob, 0) + coalesce(model_a_prob, 0)
            + coalesce(model_b_prob, 0)) / len(probs) AS mean_prob,
           round_even(mean_prob * 100, 0) - 50 AS lead
    FROM daily_comparison
    WHERE day = (SELECT max(day) FROM daily_comparison)
)
