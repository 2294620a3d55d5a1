-- Contract names without surrounding white space.
-- uses: flatten_markets
SELECT snapshot_id, market_pos, contract_pos, contract_name,
       regexp_replace(contract_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed
FROM flatten_markets
