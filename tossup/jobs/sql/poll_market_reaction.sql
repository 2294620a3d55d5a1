-- Prices in the day before and after each poll.
-- uses: poll_margins, contest_ticks
SELECT question_id, p.contest, published_at, margin,
       count(buy_yes) FILTER (fetched_at < published_at) AS ticks_before,
       avg(buy_yes) FILTER (fetched_at < published_at) AS price_before,
       count(buy_yes) FILTER (fetched_at >= published_at) AS ticks_after,
       avg(buy_yes) FILTER (fetched_at >= published_at) AS price_after
FROM poll_margins p
LEFT JOIN (SELECT * FROM contest_ticks WHERE side = 'Belvane') t
    ON t.contest = p.contest AND fetched_at >= published_at - INTERVAL 24 HOUR
   AND fetched_at < published_at + INTERVAL 24 HOUR
WHERE published_at IS NOT NULL
GROUP BY ALL
