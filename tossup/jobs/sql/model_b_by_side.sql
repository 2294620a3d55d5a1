-- Model B's chances for both sides.
-- uses: model_b_chances
SELECT code, modeldate, 'Belvane' AS side, if(isnan(win_prob), NULL, win_prob) AS win_prob
FROM model_b_chances
UNION ALL
SELECT code, modeldate, 'Tarwick', 1 - if(isnan(win_prob), NULL, win_prob) FROM model_b_chances
