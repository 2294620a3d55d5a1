-- Moves of five cents or more between priced ticks.
-- uses: contest_ticks
SELECT contest, side, fetched_at, buy_yes AS price, lag(fetched_at) OVER series AS prior_at,
       lag(buy_yes) OVER series AS prior_price,
       round_even((price - prior_price) * 100, 0)::INT AS move_cents
FROM contest_ticks
WHERE buy_yes IS NOT NULL
WINDOW series AS (PARTITION BY contest, side ORDER BY fetched_at)
QUALIFY abs(move_cents) >= 5
