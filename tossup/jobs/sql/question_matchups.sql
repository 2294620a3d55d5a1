-- Whom each question asks about.
SELECT question_id, count(*) AS row_count,
       coalesce(string_agg(DISTINCT answer, '|' ORDER BY answer), '') AS lineup,
       count(*) FILTER (is_main) AS main_rows, main_rows > 1 AS passes,
       count(DISTINCT answer) FILTER (is_main) = 2 AS both_sides
FROM (SELECT *, state IS NOT NULL AND pollster IS DISTINCT FROM 'Pollwhistle'
                AND answer IN ('Belvane', 'Tarwick') AS is_main
      FROM polls)
WHERE question_id IS NOT NULL
GROUP BY question_id
