-- One row per distinct odds line and venue column; copies counts the line's repeats.
WITH lines AS (
    SELECT *, count(*) AS copies FROM odds_scrapes GROUP BY ALL
), listed AS (
    SELECT scrape_id, scraped_at, row_label, answer, state, copies,
           list_value(*COLUMNS(* EXCLUDE (scrape_id, scraped_at, row_label, answer, state, copies)))
               AS quotes,
           json_keys(to_json(lines))[5:-3] AS venues
    FROM lines
), cells AS (
    SELECT * EXCLUDE (quotes, venues), unnest(venues) AS venue,
           generate_subscripts(quotes, 1)::INT AS venue_pos, unnest(quotes) AS quote
    FROM listed
)
SELECT *,
       answer IS NOT DISTINCT FROM chr(10) || chr(10) AS is_spacer,
       replace(replace(replace(state, '-', ' '), 'Washington Dc', 'DC'),
               'Washington State', 'Washington') AS contest,
       replace(replace(replace(replace(answer, 'Republicans', 'Tarwick'), 'Democratic', 'Belvane'),
               'Democrats', 'Belvane'), 'Democrat', 'Belvane') AS side,
       coalesce(try_cast(split_part(quote, '/', 2) AS DOUBLE), 1) AS stake,
       CASE WHEN regexp_full_match(quote, '[0-9]+(/[0-9]+)?') AND stake > 0
            THEN stake / (try_cast(split_part(quote, '/', 1) AS DOUBLE) + stake) END AS exact_prob,
       round_even(exact_prob * 100, 0) / 100 AS implied_prob
FROM cells
