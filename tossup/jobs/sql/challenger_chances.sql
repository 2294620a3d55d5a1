-- Model B's chances with their side.
-- uses: model_b_chances
SELECT *, 'Belvane' AS side FROM model_b_chances
