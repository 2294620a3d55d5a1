-- Usable results that are not alone in their question.
-- uses: question_sizes
SELECT * FROM question_sizes WHERE question_rows > 1
