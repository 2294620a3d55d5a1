-- Model B's chances with their contest.
-- uses: model_b_chances
SELECT * FROM model_b_chances LEFT JOIN contest_codes USING (code)
