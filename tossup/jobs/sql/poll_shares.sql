-- The columns that state a result.
SELECT question_id, state, pollster, answer, pct FROM polls
