-- Usable results with the size of their question.
-- uses: admitted_polls
SELECT *, count(question_id) OVER (PARTITION BY question_id) AS question_rows
FROM admitted_polls
WHERE state IS NOT NULL AND answer IN ('Belvane', 'Tarwick')
