-- Daily mean prices by how long each stood.
-- uses: contest_ticks
WITH stands AS (
    SELECT *, least(lead(fetched_at) OVER (PARTITION BY contest, side ORDER BY fetched_at),
                    fetched_at + INTERVAL 48 HOUR) AS ends_at
    FROM contest_ticks
    WHERE buy_yes IS NOT NULL
), days AS (
    SELECT *, fetched_at::DATE + unnest([0, 1, 2]) AS day FROM stands
), parts AS (
    SELECT *, epoch_us(least(ends_at, (day + 1)::TIMESTAMP))
              - epoch_us(greatest(fetched_at, day::TIMESTAMP)) AS micros
    FROM days
)
SELECT contest, side, day, sum(micros)::DOUBLE / 1e6 AS covered_seconds,
       sum(micros * buy_yes) / sum(micros)::DOUBLE AS mean_price
FROM parts
WHERE micros > 0
GROUP BY ALL
