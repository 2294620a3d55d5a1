-- Every distinct poll result.
SELECT DISTINCT question_id, state, answer, candidate_name, if(isnan(pct), NULL, pct) AS pct
FROM polls
WHERE question_id IS NOT NULL AND state IS NOT NULL
