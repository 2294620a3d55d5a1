-- Each poll row's time of publication.
-- uses: parse_feed_dates
SELECT question_id, created_at, parsed AS published_at
FROM polls LEFT JOIN parse_feed_dates ON field = 'polls.created_at' AND raw_text = created_at
