-- The contest that takes the challenger past half of the electors.
-- uses: daily_comparison
WITH levels AS (
    SELECT replace(name, '_prob', '') AS source, day, min(contest) AS contest, prob,
           count(*) AS tied,
           sum(electors) AS electors_here
    FROM daily_comparison UNPIVOT (prob FOR name
        IN (market_prob, odds_prob, model_a_prob, model_b_prob))
    JOIN outcomes USING (contest)
    WHERE electors > 0
    GROUP BY ALL
), running AS (
    SELECT *, sum(electors_here) OVER (PARTITION BY source, day ORDER BY prob DESC) AS so_far,
           sum(electors_here) OVER (PARTITION BY source, day)::BIGINT AS total_electors
    FROM levels
)
SELECT source, day, contest, prob, tied, total_electors
FROM running
WHERE 2 * so_far > total_electors AND 2 * (so_far - electors_here) <= total_electors
