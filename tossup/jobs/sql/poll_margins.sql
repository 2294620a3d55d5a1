-- One row per head-to-head question.
-- uses: main_poll_rows, readable_dates
WITH best AS (
    SELECT * FROM main_poll_rows
    WHERE pct BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY question_id, answer ORDER BY pct DESC, poll_id DESC,
        state DESC, pollster DESC, sponsors DESC, grade DESC, sample_size DESC, population DESC,
        methodology DESC, start_date DESC, end_date DESC, created_at DESC) = 1
)
SELECT b.question_id, b.contest, b.pollster,
       if(b.sample_size > 0, b.sample_size, NULL) AS sample_size,
       ended.day AS end_day,
       CASE WHEN b.created_at = created.text THEN created.day::TIMESTAMP
            WHEN regexp_full_match(b.created_at, '[^ ]* ([01]?[0-9]|2[0-3]):[0-5][0-9]')
                THEN created.day + try_cast(split_part(b.created_at, ' ', 2) || ':00' AS TIME)
       END AS published_at,
       b.pct AS belvane_pct, t.pct AS tarwick_pct, b.pct - t.pct AS margin
FROM best b
JOIN best t ON t.question_id = b.question_id AND b.answer = 'Belvane' AND t.answer = 'Tarwick'
LEFT JOIN readable_dates ended ON ended.text = b.end_date
LEFT JOIN readable_dates created ON created.text = split_part(b.created_at, ' ', 1)
