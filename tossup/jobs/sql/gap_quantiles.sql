-- Weekly percentiles of the gap between odds and market.
-- uses: odds_market_asof
WITH weeks AS (
    SELECT side, date_trunc('week', scraped_at)::DATE AS week, count(*) AS observations,
           list(odds_minus_market ORDER BY odds_minus_market) AS gaps
    FROM odds_market_asof
    WHERE odds_minus_market IS NOT NULL
    GROUP BY ALL
)
SELECT side, week, percentile, observations,
       gaps[ceil(observations * percentile / 100)::BIGINT] AS gap
FROM (SELECT *, unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile FROM weeks)
