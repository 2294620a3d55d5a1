-- The rows of learned_vote_margin without the prediction.
-- uses: poll_margins
SELECT contest, count(*) AS questions, arg_max(margin, question_id) AS latest_margin,
       dem_pct - rep_pct AS actual_margin
FROM poll_margins JOIN outcomes USING (contest)
WHERE NOT isnan(dem_pct - rep_pct) AND md5(contest) < '4'
GROUP BY ALL
