-- Each line's mean implied probability.
-- uses: odds_cells
WITH lines AS (
    SELECT scrape_id, scraped_at, row_label, contest, side, copies,
           count(implied_prob)::INT AS venue_count,
           list(coalesce(implied_prob, 0) ORDER BY venue_pos) AS probs
    FROM odds_cells
    WHERE NOT is_spacer
    GROUP BY ALL
)
SELECT scrape_id, scraped_at, row_label, contest, side, venue_count,
       round_even(list_reduce(probs, lambda a, b: a + b) / nullif(venue_count, 0) * 100, 0) / 100
           AS odds_prob
FROM (SELECT *, unnest(range(copies)) FROM lines)
