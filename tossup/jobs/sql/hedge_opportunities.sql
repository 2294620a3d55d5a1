-- The cheapest way to back both sides.
-- uses: contest_ticks, venue_probabilities
WITH last_ticks AS (
    SELECT * FROM contest_ticks
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY contest, side)
), last_quotes AS (
    SELECT * FROM venue_probabilities
    QUALIFY rank() OVER (PARTITION BY contest ORDER BY scraped_at DESC, scrape_id DESC) = 1
), offers AS (
    SELECT contest, side, 'market_yes' AS route, buy_yes AS cost, fetched_at AS seen FROM last_ticks
    UNION ALL
    SELECT contest, if(side = 'Belvane', 'Tarwick', 'Belvane'), 'market_no', buy_no, fetched_at
    FROM last_ticks
    UNION ALL
    SELECT contest, side, venue, exact_prob, scraped_at FROM last_quotes
), recent AS (
    SELECT * FROM offers
    WHERE cost IS NOT NULL AND side IN ('Belvane', 'Tarwick')
    QUALIFY seen >= max(seen) OVER (PARTITION BY contest) - INTERVAL 24 HOUR
), cheapest AS (
    SELECT * FROM recent QUALIFY row_number() OVER (PARTITION BY contest, side ORDER BY cost,
           route) = 1
)
SELECT b.contest, b.route AS belvane_route, b.cost AS belvane_cost,
       t.route AS tarwick_route, t.cost AS tarwick_cost, b.cost + t.cost AS total_cost,
       b.cost / total_cost AS belvane_stake, total_cost < 0.999999 AS is_hedge
FROM cheapest b
JOIN cheapest t ON t.contest = b.contest AND b.side = 'Belvane' AND t.side = 'Tarwick'
