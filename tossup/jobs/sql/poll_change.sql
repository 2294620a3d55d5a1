-- Each pollster's change since its previous poll of a contest.
-- uses: poll_margins
WITH days AS (
    SELECT contest, pollster, end_day, max(question_id) AS question_id,
           arg_max(margin, question_id) AS margin
    FROM poll_margins
    WHERE pollster IS NOT NULL AND end_day IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(end_day) OVER series AS prior_end_day, lag(margin) OVER series AS prior_margin,
       margin - prior_margin AS margin_change
FROM days
WINDOW series AS (PARTITION BY contest, pollster ORDER BY end_day)
