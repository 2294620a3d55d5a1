-- The last odds against the last price of every six-hour window.
-- uses: contest_ticks, quoted_main_lines
WITH prices AS (
    SELECT contest, side, time_bucket(INTERVAL 6 HOUR, fetched_at) AS window_start,
           last(buy_yes ORDER BY fetched_at) AS market_yes
    FROM contest_ticks
    WHERE buy_yes IS NOT NULL
    GROUP BY ALL
), odds AS (
    SELECT contest, side, time_bucket(INTERVAL 6 HOUR, scraped_at) AS window_start,
           last(odds_prob ORDER BY scraped_at, scrape_id, row_label) AS odds_prob
    FROM quoted_main_lines
    GROUP BY ALL
)
SELECT *, round_even((odds_prob - market_yes) * 100, 0) / 100 + 0.0 AS odds_minus_market
FROM prices JOIN odds USING (contest, side, window_start)
