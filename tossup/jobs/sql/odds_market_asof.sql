-- Each odds line with the market price of the 24 hours before.
-- uses: quoted_main_lines, contest_ticks
WITH matched AS (
    SELECT o.*, t.fetched_at AS tick_at, t.buy_yes,
           t.fetched_at >= o.scraped_at - INTERVAL 24 HOUR AS is_recent
    FROM quoted_main_lines o
    ASOF LEFT JOIN (SELECT * FROM contest_ticks WHERE buy_yes IS NOT NULL) t
        ON t.contest = o.contest AND t.side = o.side AND t.fetched_at <= o.scraped_at
)
SELECT scrape_id, row_label, scraped_at, contest, side, odds_prob,
       if(is_recent, tick_at, NULL) AS fetched_at, if(is_recent, buy_yes, NULL) AS market_yes,
       round_even((odds_prob - market_yes) * 100, 0) / 100 + 0.0 AS odds_minus_market
FROM matched
