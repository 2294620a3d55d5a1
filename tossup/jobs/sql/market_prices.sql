-- Labeled contracts, where a missing offer costs 0.
-- uses: labeled_contracts
SELECT snapshot_id, fetched_at, market_id, contract_id, contest, side,
       coalesce(buy_yes, 0) AS buy_yes, coalesce(buy_no, 0) AS buy_no,
       coalesce(sell_yes, 0) AS sell_yes, coalesce(sell_no, 0) AS sell_no
FROM labeled_contracts
