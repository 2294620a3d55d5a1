-- Each poll against the last average before it.
-- uses: poll_margins, labeled_averages
WITH days AS (
    SELECT contest, average_date, max(pct_estimate) FILTER (side = 'Belvane')
                                  - max(pct_estimate) FILTER (side = 'Tarwick') AS lead_in_average
    FROM labeled_averages
    WHERE pct_estimate BETWEEN 0 AND 100
    GROUP BY contest, average_date
    HAVING lead_in_average IS NOT NULL
)
SELECT question_id, p.contest, end_day, margin, max(d.average_date) AS average_date,
       arg_max(lead_in_average, d.average_date) AS average_margin,
       margin - average_margin AS surprise
FROM poll_margins p
LEFT JOIN days d ON d.contest = p.contest AND d.average_date < p.end_day
GROUP BY question_id, p.contest, end_day, margin
