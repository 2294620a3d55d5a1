-- Every contract's newest prices.
-- uses: flatten_markets
SELECT contract_id, market_id, contract_name, buy_yes, buy_no, sell_yes, sell_no,
       min(fetched_at) OVER contract AS first_seen, max(fetched_at) OVER contract AS last_seen,
       count(*) OVER contract AS sightings
FROM flatten_markets
WHERE contract_id IS NOT NULL
WINDOW contract AS (PARTITION BY contract_id)
QUALIFY row_number() OVER (PARTITION BY contract_id
    ORDER BY fetched_at DESC, snapshot_id DESC, market_pos DESC, contract_pos DESC) = 1
