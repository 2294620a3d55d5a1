-- The opponent's No price in the same snapshot.
-- uses: market_prices
WITH opponents AS (
    SELECT snapshot_id, contest, max(buy_no) AS opp_no,
           CASE side WHEN 'Belvane' THEN 'Tarwick' WHEN 'Tarwick' THEN 'Belvane' END AS side
    FROM market_prices
    GROUP BY ALL
)
SELECT * FROM market_prices LEFT JOIN opponents USING (snapshot_id, contest, side)
