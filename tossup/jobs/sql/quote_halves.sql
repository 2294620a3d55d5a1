-- Every quote split at its first slash.
-- uses: quote_probabilities
SELECT * EXCLUDE (implied_prob), split_part(quote, '/', 1) AS win,
       regexp_extract_all(quote, '(?s)/(.*)', 1)[1] AS stake
FROM quote_probabilities
