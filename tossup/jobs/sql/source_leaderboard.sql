-- Scores over the whole campaign.
-- uses: scored_cases
SELECT source, count(*) AS cases, avg(pow(prob - won, 2)) AS brier_score,
       avg(-ln(greatest(if(won = 1, prob, 1 - prob), 0.001))) AS log_loss,
       avg((prob > 0.5 AND won = 1 OR prob < 0.5 AND won = 0)::INT) AS hit_rate
FROM scored_cases
GROUP BY source
