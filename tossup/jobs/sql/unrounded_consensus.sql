-- Each line's mean probability before rounding.
-- uses: odds_cells
SELECT scrape_id, row_label, mean_prob
FROM odds_scrapes
JOIN (SELECT scrape_id, row_label, avg(implied_prob) AS mean_prob
      FROM odds_cells WHERE NOT is_spacer GROUP BY ALL) USING (scrape_id, row_label)
