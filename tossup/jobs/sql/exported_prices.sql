-- The export holds the prices unchanged.
-- uses: market_prices
SELECT * FROM market_prices
