-- Model A's latest run per state and branch.
-- uses: model_a_sides
SELECT * EXCLUDE (by_date, by_text) FROM model_a_sides WHERE by_date = 1
