-- The halves of every quote as whole numbers.
-- uses: quote_halves
SELECT scrape_id, row_label, venue, quote,
       coalesce(try_cast(trunc(try_cast(regexp_extract(COLUMNS(['win', 'stake']), '^[ 0-9eE.+-]*$')
                                        AS DOUBLE)) AS BIGINT), 0) AS '\0'
FROM quote_halves
