-- Periods of quoting without a pause of over 48 hours.
-- uses: odds_consensus
WITH paused AS (
    SELECT *, scraped_at > lag(scraped_at) OVER (PARTITION BY contest ORDER BY scraped_at)
                           + INTERVAL 48 HOUR AS after_pause
    FROM odds_consensus
    WHERE contest IS NOT NULL AND odds_prob IS NOT NULL
), numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY contest ORDER BY scraped_at) AS pauses
    FROM paused
)
SELECT contest, min(scraped_at) AS session_start, max(scraped_at) AS session_end,
       count(DISTINCT scrape_id) AS scrapes, max(venue_count) AS max_venues
FROM numbered
GROUP BY contest, pauses
