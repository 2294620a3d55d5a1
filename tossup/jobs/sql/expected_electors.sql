-- The challenger's expected electors per source and day.
-- uses: daily_comparison
SELECT replace(name, '_prob', '') AS source, day, count(*) AS contests,
       sum(electors)::BIGINT AS total_electors, sum(electors * prob) AS expected_electors,
       sum(if(prob > 0.5, electors, 0))::BIGINT AS favored_electors
FROM daily_comparison UNPIVOT (prob FOR name
    IN (market_prob, odds_prob, model_a_prob, model_b_prob))
JOIN outcomes USING (contest)
WHERE electors IS NOT NULL
GROUP BY ALL
