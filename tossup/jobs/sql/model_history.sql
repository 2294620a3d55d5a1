-- All runs of both models.
-- uses: model_a_sides, one_sided_model
SELECT 'model_a' AS source, contest, NULL AS code, branch, model_date, side,
       model_a_prob AS win_prob, voteshare
FROM model_a_sides
UNION ALL
SELECT 'model_b', contest, code, NULL, model_date, side, model_b_prob, NULL FROM one_sided_model
