-- The markets on who wins a contest.
-- uses: listed_markets
SELECT * FROM listed_markets
WHERE market_name LIKE '%Which party will win%' AND market_name LIKE '%2020 presidential electio%'
