-- The lenient and the strict reading of every quote text.
-- uses: odds_cells
WITH texts AS (
    SELECT quote, sum(copies)::BIGINT AS cells, max(implied_prob) AS strict_prob,
           list_transform(
               [split_part(quote, '/', 1), regexp_extract(quote, '(?s)/(.*)', 1)],
               lambda half: coalesce(
                   CASE WHEN regexp_full_match(half,
                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        THEN try_cast(trunc(try_cast(half AS DOUBLE)) AS BIGINT) END, 0)) AS halves
    FROM odds_cells
    WHERE quote IS NOT NULL
    GROUP BY quote
)
SELECT quote, cells, halves[1] AS numerator, if(halves[2] = 0, 1, halves[2]) AS denominator,
       round_even(denominator / nullif(numerator::DOUBLE + denominator, 0) * 100, 0) / 100 + 0.0
           AS coerced_prob,
       strict_prob
FROM texts
