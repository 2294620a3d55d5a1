-- How many venues quote each line.
-- uses: odds_cells
SELECT scrape_id, row_label, state, answer, quotes
FROM odds_scrapes
JOIN (SELECT scrape_id, row_label, count(quote)::INT AS quotes FROM odds_cells GROUP BY ALL)
    USING (scrape_id, row_label)
