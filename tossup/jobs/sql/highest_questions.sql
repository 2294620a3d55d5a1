-- Each candidate's result from the highest question.
-- uses: main_poll_rows
SELECT DISTINCT ON (contest, candidate_name)
       contest, candidate_name, answer AS side, question_id, pollster, pct AS latest_poll_pct,
       end_date AS poll_end_date
FROM main_poll_rows
ORDER BY question_id DESC, pct DESC, end_date DESC, pollster DESC, answer DESC
