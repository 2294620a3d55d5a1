-- Model B's chances under the shared column names.
SELECT state AS code, date AS modeldate, projected_win_prob AS win_prob FROM model_b_runs
