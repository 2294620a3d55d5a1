-- Every run of model A as two rows, ranked within its state and branch by date and by date text.
-- uses: readable_dates
WITH cleaned AS (
    SELECT state, branch, modeldate, day AS model_date, candidate_inc, candidate_chal,
           if(isnan(COLUMNS('^(win|vote).*')), NULL, COLUMNS('^(win|vote).*')) AS '\0',
           regexp_replace(regexp_replace(replace(state, 'District of Columbia', 'DC'),
               'ME-([12])', 'ME-0\1', 'g'), 'NE-([123])', 'NE-0\1', 'g') AS contest
    FROM model_a_runs LEFT JOIN readable_dates ON text = modeldate
), tied AS (
    SELECT *, row_number() OVER (PARTITION BY state, branch ORDER BY candidate_inc DESC,
        candidate_chal DESC, winstate_inc DESC, winstate_chal DESC, voteshare_inc DESC,
        voteshare_chal DESC, voteshare_inc_hi DESC, voteshare_chal_hi DESC, voteshare_inc_lo DESC,
        voteshare_chal_lo DESC, win_ec_if_win_state_inc DESC, win_ec_if_win_state_chal DESC,
        win_state_if_win_ec_inc DESC, win_state_if_win_ec_chal DESC) AS tiebreak
    FROM cleaned
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY state, branch ORDER BY model_date DESC, tiebreak)
               AS by_date,
           row_number() OVER (PARTITION BY state, branch ORDER BY modeldate DESC, tiebreak)
               AS by_text
    FROM tied
)
SELECT by_date, by_text, state, branch, 'inc' AS role, contest, candidate_inc AS side, model_date,
       winstate_inc AS model_a_prob, voteshare_inc AS voteshare, voteshare_inc_hi AS voteshare_hi,
       voteshare_inc_lo AS voteshare_lo, win_ec_if_win_state_inc AS win_ec_if_win_state,
       win_state_if_win_ec_inc AS win_state_if_win_ec
FROM ranked
UNION ALL
SELECT by_date, by_text, state, branch, 'chal', contest, candidate_chal, model_date, winstate_chal,
       voteshare_chal, voteshare_chal_hi, voteshare_chal_lo, win_ec_if_win_state_chal,
       win_state_if_win_ec_chal
FROM ranked
