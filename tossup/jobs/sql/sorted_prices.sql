-- The prices by contest, side and time.
-- uses: market_prices
SELECT * FROM market_prices ORDER BY contest, side NULLS LAST, fetched_at
