-- Every quote with its implied probability.
-- uses: odds_cells
SELECT scrape_id, row_label, venue, quote, implied_prob
FROM (SELECT *, unnest(range(copies)) FROM odds_cells WHERE quote IS NOT NULL)
