-- One tick per contest, main side and moment.
-- uses: labeled_contracts
SELECT contest, side, fetched_at, snapshot_id,
       CASE WHEN buy_yes > 0 AND buy_yes <= 1 THEN buy_yes END AS buy_yes,
       CASE WHEN buy_no > 0 AND buy_no <= 1 THEN buy_no END AS buy_no,
       CASE WHEN sell_yes > 0 AND sell_yes <= 1 THEN sell_yes END AS sell_yes,
       CASE WHEN sell_no > 0 AND sell_no <= 1 THEN sell_no END AS sell_no
FROM labeled_contracts
WHERE side IN ('Belvane', 'Tarwick')
QUALIFY row_number() OVER (PARTITION BY contest, side, fetched_at
                           ORDER BY snapshot_id DESC, market_pos DESC, contract_pos DESC) = 1
