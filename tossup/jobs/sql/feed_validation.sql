-- Failures per table and rule.
-- uses: readable_dates, odds_cells
WITH distinct_rows AS (
    SELECT 'polls' AS table_name, copies, state, end_date AS dated,
           isfinite(pct) AND pct BETWEEN 0 AND 100 AS is_fine
    FROM (SELECT *, count(*) AS copies FROM polls GROUP BY ALL)
    UNION ALL
    SELECT 'poll_averages', copies, state, modeldate,
           isfinite(pct_estimate) AND pct_estimate BETWEEN 0 AND 100
    FROM (SELECT *, count(*) AS copies FROM poll_averages GROUP BY ALL)
    UNION ALL
    SELECT 'model_a_runs', copies, state, modeldate,
           isfinite(winstate_inc + winstate_chal)
           AND winstate_inc BETWEEN 0 AND 1 AND winstate_chal BETWEEN 0 AND 1
    FROM (SELECT *, count(*) AS copies FROM model_a_runs GROUP BY ALL)
    UNION ALL
    SELECT 'model_b_runs', copies, state, date,
           isfinite(projected_win_prob) AND projected_win_prob BETWEEN 0 AND 1
    FROM (SELECT *, count(*) AS copies FROM model_b_runs GROUP BY ALL)
    UNION ALL
    SELECT 'odds_scrapes', copies, state, NULL, count(quote) = count(exact_prob)
    FROM odds_cells GROUP BY scrape_id, row_label, copies, state
), totals AS (
    SELECT table_name, sum(copies)::BIGINT AS rows_checked,
           sum(if(state IS NULL, copies, 0))::BIGINT AS no_state, sum(copies - 1)::BIGINT AS repeat,
           sum(if(is_fine, 0, copies))::BIGINT AS bad_value,
           sum(if(day IS NULL, copies, 0)) FILTER (table_name <> 'odds_scrapes')::BIGINT AS bad_date
    FROM distinct_rows LEFT JOIN readable_dates ON text = dated
    GROUP BY table_name
)
SELECT table_name, rule_name, rows_checked, rows_failed
FROM totals UNPIVOT (rows_failed FOR rule_name IN (no_state, repeat, bad_value, bad_date))
