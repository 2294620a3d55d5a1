-- Every run of model A as one row per side.
-- uses: model_a_sides
SELECT * EXCLUDE (by_date, by_text) FROM model_a_sides
