-- The rows of both models in one table.
SELECT * FROM model_a_runs UNION ALL BY NAME SELECT * FROM model_b_runs
