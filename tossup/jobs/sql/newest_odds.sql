-- Each contest's newest scrape.
-- uses: odds_consensus
SELECT * FROM odds_consensus
QUALIFY rank() OVER (PARTITION BY contest ORDER BY scraped_at DESC, scrape_id DESC) = 1
