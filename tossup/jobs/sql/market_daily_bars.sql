-- Daily open, high, low and close.
-- uses: contest_ticks
SELECT contest, side, fetched_at::DATE AS day,
       first(buy_yes ORDER BY fetched_at) AS open_price, max(buy_yes) AS high_price,
       min(buy_yes) AS low_price, last(buy_yes ORDER BY fetched_at) AS close_price,
       avg(sell_yes) AS mean_bid, count(*) AS ticks
FROM contest_ticks
WHERE buy_yes IS NOT NULL
GROUP BY ALL
