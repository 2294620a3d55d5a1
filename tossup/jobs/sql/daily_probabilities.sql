-- Every source's daily chance for the challenger.
-- uses: contest_ticks, quoted_main_lines, model_a_sides, one_sided_model
WITH observed AS (
    SELECT 'market' AS source, contest, fetched_at::DATE AS day,
           last(buy_yes ORDER BY fetched_at) AS prob
    FROM contest_ticks WHERE side = 'Belvane' AND buy_yes IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'odds', contest, scraped_at::DATE,
           last(odds_prob ORDER BY scraped_at, scrape_id, row_label)
    FROM quoted_main_lines WHERE side = 'Belvane' GROUP BY ALL
    UNION ALL
    SELECT 'model_a', contest, model_date, max(model_a_prob)
    FROM model_a_sides
    WHERE role = 'chal' AND side = 'Belvane' AND branch = 'President' AND model_a_prob BETWEEN 0
        AND 1
    GROUP BY ALL
    UNION ALL
    SELECT 'model_b', contest, model_date, max(model_b_prob)
    FROM one_sided_model WHERE side = 'Belvane' AND model_b_prob BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT * FROM observed WHERE contest IS NOT NULL AND day IS NOT NULL
