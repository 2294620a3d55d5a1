-- Returns from buying on the first day with a given edge.
-- uses: market_daily_bars, daily_probabilities
WITH edges AS (
    SELECT *, round_even((if(side = 'Belvane', prob, 1 - prob) - close_price) * 100, 0) AS edge,
           unnest([2, 5, 10, 20]) AS min_edge
    FROM market_daily_bars JOIN daily_probabilities USING (contest,
        day) JOIN outcomes USING (contest)
    WHERE source <> 'market' AND winner IS NOT NULL
), purchases AS (
    SELECT * FROM edges
    WHERE edge >= min_edge
    QUALIFY day = min(day) OVER (PARTITION BY source, min_edge, contest, side)
)
SELECT source, min_edge, count(*) AS bets, count(*) FILTER (side = winner) AS wins,
       sum(close_price) AS spent, wins / spent AS payout_ratio
FROM purchases
GROUP BY source, min_edge
