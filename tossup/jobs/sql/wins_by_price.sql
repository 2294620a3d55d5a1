-- The cases and wins per closing price that market_recalibration fits its curve to.
-- uses: market_daily_bars
SELECT round_even(close_price * 100, 0)::INT AS price_cents, count(*) AS cases,
       count(*) FILTER (side = winner) AS wins
FROM market_daily_bars JOIN outcomes USING (contest)
WHERE winner IS NOT NULL
GROUP BY price_cents
