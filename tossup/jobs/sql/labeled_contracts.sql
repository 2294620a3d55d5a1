-- The contracts on who wins a contest, with contest and side.
-- uses: flatten_markets
WITH cut AS (
    SELECT *,
           regexp_extract(replace(market_name, 'in the  2020', 'in the 2020'),
               '(?s)Which party will win(.*?)(in the 2020 presidential electio|$)', 1) AS contest,
           replace(replace(contract_name, 'Republican', 'Tarwick'), 'Democratic', 'Belvane') AS side
    FROM flatten_markets
    WHERE contains(market_name, 'Which party will win')
      AND contains(market_name, '2020 presidential electio')
)
SELECT * REPLACE (
    regexp_replace(contest, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS contest,
    regexp_replace(side, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS side)
FROM cut
