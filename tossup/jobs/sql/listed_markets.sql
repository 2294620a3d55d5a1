-- One row per market of every snapshot.
SELECT snapshot_id, fetched_at, (m_no - 1)::INT AS market_pos, m.id AS market_id,
       m.name AS market_name, len(m.contracts)::INT AS contracts
FROM (SELECT snapshot_id, fetched_at, unnest(markets) AS m, generate_subscripts(markets, 1) AS m_no
      FROM market_snapshots)
WHERE m IS NOT NULL
