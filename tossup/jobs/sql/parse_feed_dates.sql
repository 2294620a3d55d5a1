-- How each date text is read.
-- uses: readable_dates
WITH texts AS (
    SELECT 'polls.end_date' AS field, end_date AS raw_text FROM polls
    UNION ALL SELECT 'polls.created_at', created_at FROM polls
    UNION ALL SELECT 'poll_averages.modeldate', modeldate FROM poll_averages
    UNION ALL SELECT 'model_a_runs.modeldate', modeldate FROM model_a_runs
    UNION ALL SELECT 'model_b_runs.date', date FROM model_b_runs
)
SELECT field, raw_text,
       CASE WHEN raw_text = text THEN day::TIMESTAMP
            WHEN field = 'polls.created_at'
                 AND regexp_full_match(raw_text, '[^ ]* ([01]?[0-9]|2[0-3]):[0-5][0-9]')
                THEN day + try_cast(split_part(raw_text, ' ', 2) || ':00' AS TIME)
       END AS parsed,
       count(*) AS row_count
FROM texts LEFT JOIN readable_dates ON text = split_part(raw_text, ' ', 1)
WHERE raw_text IS NOT NULL
GROUP BY ALL
