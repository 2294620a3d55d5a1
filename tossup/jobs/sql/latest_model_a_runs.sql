-- Model A's latest chances per state and branch.
-- uses: two_sided_model
SELECT state, branch, model_date, max(model_a_prob) FILTER (role = 'inc') AS winstate_inc,
       max(model_a_prob) FILTER (role = 'chal') AS winstate_chal
FROM two_sided_model
GROUP BY ALL
