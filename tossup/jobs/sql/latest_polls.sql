-- The latest head-to-head share per contest and candidate name.
-- uses: main_poll_rows
SELECT contest, candidate_name, answer AS side, question_id, pollster, pct AS latest_poll_pct,
       end_date AS poll_end_date
FROM (SELECT * FROM main_poll_rows QUALIFY count(question_id) OVER (PARTITION BY question_id) > 1)
QUALIFY row_number() OVER (PARTITION BY contest, candidate_name
    ORDER BY question_id DESC, pct DESC NULLS LAST, end_date DESC NULLS LAST,
             pollster DESC NULLS LAST, answer DESC) = 1
