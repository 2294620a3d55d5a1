-- Each contest's newest snapshot, with the opponent's No price.
-- uses: market_prices
SELECT contest, side, buy_yes AS market_yes,
       CASE side WHEN 'Belvane' THEN max(buy_no) FILTER (side = 'Tarwick') OVER market
                 WHEN 'Tarwick' THEN max(buy_no) FILTER (side = 'Belvane') OVER market
       END AS market_opp_no
FROM (SELECT * FROM market_prices
      QUALIFY rank() OVER (PARTITION BY contest ORDER BY fetched_at DESC, snapshot_id DESC) = 1)
WINDOW market AS (PARTITION BY contest)
