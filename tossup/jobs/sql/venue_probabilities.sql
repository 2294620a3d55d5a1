-- Each valid quote's probability.
-- uses: odds_cells
SELECT scrape_id, row_label, venue, scraped_at, contest, side, quote, exact_prob, implied_prob
FROM odds_cells
WHERE NOT is_spacer AND exact_prob IS NOT NULL
