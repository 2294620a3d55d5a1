-- Each venue's pair of quotes without its margin.
-- uses: venue_probabilities
SELECT scrape_id, scraped_at, contest, venue,
       arg_max(exact_prob, row_label) FILTER (side = 'Belvane') AS belvane_prob,
       arg_max(exact_prob, row_label) FILTER (side = 'Tarwick') AS tarwick_prob,
       belvane_prob + tarwick_prob AS booksum, belvane_prob / booksum AS fair_prob
FROM venue_probabilities
WHERE contest IS NOT NULL
GROUP BY scrape_id, scraped_at, contest, venue
HAVING booksum IS NOT NULL
