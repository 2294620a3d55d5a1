-- The periods of unchanged buying prices.
-- uses: contest_ticks
WITH marked AS (
    SELECT *, (row_number() OVER series = 1
               OR buy_yes IS DISTINCT FROM lag(buy_yes) OVER series
               OR buy_no IS DISTINCT FROM lag(buy_no) OVER series)::INT AS starts
    FROM contest_ticks
    WINDOW series AS (PARTITION BY contest, side ORDER BY fetched_at)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY contest, side ORDER BY fetched_at) AS run FROM marked
)
SELECT contest, side, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY contest, side ORDER BY run) AS valid_to,
       buy_yes, buy_no, count(*) AS ticks
FROM numbered
GROUP BY contest, side, run, buy_yes, buy_no
