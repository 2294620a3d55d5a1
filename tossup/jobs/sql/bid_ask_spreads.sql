-- Buying less selling price of both shares.
-- uses: flatten_markets
SELECT *, round_even((buy_yes - sell_yes) * 100, 0) / 100 + 0.0 AS yes_spread,
       round_even((buy_no - sell_no) * 100, 0) / 100 + 0.0 AS no_spread
FROM flatten_markets
