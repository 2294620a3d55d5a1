-- The report with dates ordered as text, coerced quotes and null sides that match.
-- uses: newest_prices, newest_odds, coerced_quotes, latest_polls, model_a_sides, newest_model_b
WITH coerced AS (
    SELECT scrape_id, row_label,
           list_reduce(list(coalesce(coerced_prob, 0) ORDER BY venue_pos), lambda a, b: a + b)
               / nullif(count(coerced_prob), 0) AS mean_prob
    FROM odds_cells LEFT JOIN coerced_quotes USING (quote)
    GROUP BY scrape_id, row_label
), odds AS (
    SELECT contest, side, round_even(mean_prob * 100, 0) / 100 + 0.0 AS odds_prob
    FROM newest_odds JOIN coerced USING (scrape_id, row_label)
)
SELECT m.contest, m.side, latest_poll_pct, poll_end_date, model_a_prob, model_b_prob, market_yes,
       market_opp_no, odds_prob,
       round_even((odds_prob - market_yes) * 100, 0) / 100 + 0.0 AS odds_minus_market,
       round_even((model_a_prob - market_yes) * 100, 0) / 100 + 0.0 AS model_a_minus_market,
       round_even((model_a_prob - odds_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_odds,
       round_even((model_a_prob - model_b_prob) * 100, 0) / 100 + 0.0 AS model_a_minus_model_b
FROM newest_prices m
LEFT JOIN odds o ON o.contest = m.contest AND o.side IS NOT DISTINCT FROM m.side
LEFT JOIN latest_polls p ON p.contest = m.contest AND p.side = m.side
LEFT JOIN (SELECT * FROM model_a_sides WHERE by_text = 1) a
    ON a.contest = m.contest AND a.side IS NOT DISTINCT FROM m.side
LEFT JOIN newest_model_b b ON b.contest = m.contest AND b.side = m.side
