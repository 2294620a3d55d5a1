-- The text between the contest markers.
-- uses: listed_markets
SELECT *, regexp_extract_all(market_name,
    '(?s)Which party will win(.*?)(in the 2020 presidential electio|$)', 1)[1] AS cut
FROM listed_markets
