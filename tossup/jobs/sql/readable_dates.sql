-- Every date text of the archives that names a real day.
WITH texts AS (
    SELECT end_date AS text FROM polls
    UNION SELECT split_part(created_at, ' ', 1) FROM polls
    UNION SELECT modeldate FROM poll_averages
    UNION SELECT modeldate FROM model_a_runs
    UNION SELECT date FROM model_b_runs
)
SELECT text, CAST(CASE
    WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(text, '%Y-%m-%d')
    WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}){1,2}')
        THEN try_strptime(regexp_replace(text, '/([0-9]{2})$', '/20\1'), '%m/%d/%Y')
    END AS DATE) AS day
FROM texts
WHERE day IS NOT NULL
