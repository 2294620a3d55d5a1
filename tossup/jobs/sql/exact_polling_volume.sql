-- The true counts that polling_volume estimates.
-- uses: parse_feed_dates
SELECT pollster, week, count(*) AS row_count, count(DISTINCT question_id) AS questions,
       count(DISTINCT state) AS states
FROM polls
JOIN (SELECT field, raw_text, date_trunc('week', parsed)::DATE AS week FROM parse_feed_dates)
    ON field = 'polls.created_at' AND raw_text = created_at
WHERE pollster IS NOT NULL AND week IS NOT NULL
GROUP BY CUBE (pollster, week)
