-- Quotes per venue column.
-- uses: odds_cells
SELECT venue, venue_pos,
       sum(if(quote IS NOT NULL AND NOT is_spacer, copies, 0))::BIGINT AS quotes,
       sum(if(exact_prob IS NOT NULL AND NOT is_spacer, copies, 0))::BIGINT AS valid_quotes,
       quotes > 0 AS kept
FROM odds_cells
GROUP BY venue, venue_pos
