-- One row per contract of every market.
WITH listed AS (
    SELECT snapshot_id, fetched_at, unnest(markets) AS m, generate_subscripts(markets, 1) AS m_no
    FROM market_snapshots
), offered AS (
    SELECT *, unnest(m.contracts) AS c, generate_subscripts(m.contracts, 1) AS c_no FROM listed
)
SELECT snapshot_id, (m_no - 1)::INT AS market_pos, (c_no - 1)::INT AS contract_pos, fetched_at,
       m.id AS market_id, m.name AS market_name, c.id AS contract_id, c.name AS contract_name,
       if(isnan(c.bestBuyYesCost), NULL, c.bestBuyYesCost) AS buy_yes,
       if(isnan(c.bestBuyNoCost), NULL, c.bestBuyNoCost) AS buy_no,
       if(isnan(c.bestSellYesCost), NULL, c.bestSellYesCost) AS sell_yes,
       if(isnan(c.bestSellNoCost), NULL, c.bestSellNoCost) AS sell_no
FROM offered
WHERE c IS NOT NULL
