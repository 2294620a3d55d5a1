-- Every contract with 0 for a missing offer.
-- uses: flatten_markets
SELECT * REPLACE (coalesce(buy_yes, 0) AS buy_yes, coalesce(buy_no, 0) AS buy_no,
                  coalesce(sell_yes, 0) AS sell_yes, coalesce(sell_no, 0) AS sell_no)
FROM flatten_markets
