-- Quotes left unchanged for 72 hours or more.
-- uses: venue_probabilities
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY contest, side, venue
                              ORDER BY scraped_at, scrape_id, row_label)
           - row_number() OVER (PARTITION BY contest, side, venue, quote
                                ORDER BY scraped_at, scrape_id, row_label) AS run
    FROM venue_probabilities
    WHERE contest IS NOT NULL AND side IN ('Belvane', 'Tarwick')
)
SELECT contest, side, venue, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, quote,
       count(*) AS sightings
FROM numbered
GROUP BY contest, side, venue, quote, run
HAVING last_seen >= first_seen + INTERVAL 72 HOUR
