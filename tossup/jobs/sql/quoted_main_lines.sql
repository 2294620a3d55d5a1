-- The distinct odds lines that have a contest, a main side and a consensus.
-- uses: odds_consensus
SELECT DISTINCT *
FROM odds_consensus
WHERE contest IS NOT NULL AND odds_prob IS NOT NULL AND side IN ('Belvane', 'Tarwick')
