-- The cheaper of a Yes share and the opponent's No share.
-- uses: contest_ticks
SELECT t.contest, t.side, t.fetched_at, t.buy_yes, o.buy_no AS opp_no,
       least(t.buy_yes, o.buy_no) AS cost,
       CASE WHEN t.buy_yes = cost THEN 'yes' WHEN cost IS NOT NULL THEN 'opposite_no' END AS route
FROM contest_ticks t
LEFT JOIN contest_ticks o ON o.contest = t.contest AND o.fetched_at = t.fetched_at
    AND o.side <> t.side
