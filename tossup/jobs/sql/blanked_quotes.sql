-- Every quote, blanked if it gives no probability.
-- uses: quote_probabilities
SELECT * REPLACE (if(implied_prob IS NULL, NULL, quote) AS quote) FROM quote_probabilities
