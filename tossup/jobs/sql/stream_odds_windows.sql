-- The consensus in sliding 24-hour windows.
-- uses: quoted_main_lines
SELECT contest, side, time_bucket(INTERVAL 6 HOUR, scraped_at) - to_hours(earlier) AS window_start,
       count(*) AS lines, avg(odds_prob) AS mean_prob, min(odds_prob) AS min_prob,
       max(odds_prob) AS max_prob
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM quoted_main_lines)
GROUP BY ALL
