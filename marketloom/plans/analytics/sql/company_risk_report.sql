-- The risk measures of each loaded company's split-adjusted bars.
WITH ${loaded_tables},
days AS (
    SELECT ticker AS symbol, daily_return AS own, avg(daily_return) OVER (PARTITION BY trade_date) AS market,
        1 - close_price / max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS fall
    FROM (${split_adjusted_prices})
),
measures AS (
    SELECT symbol, count(own) AS n, stddev_samp(own) * sqrt(252) AS volatility, max(fall) AS max_drawdown,
        list(own ORDER BY own NULLS LAST)[:(count(own) + 19) // 20] AS tail,
        CASE WHEN count(DISTINCT market) FILTER (own IS NOT NULL) > 1 THEN regr_slope(own, market) END AS beta
    FROM days GROUP BY symbol
)
SELECT symbol, sector, coalesce(counted.n, 0) AS return_count, volatility, -list_max(tail) AS value_at_risk,
    -list_avg(tail) AS expected_shortfall, max_drawdown, beta
FROM (SELECT symbol, sector FROM merged_companies)
LEFT JOIN (SELECT symbol, n FROM measures) counted USING (symbol)
LEFT JOIN (FROM measures WHERE n >= 30) USING (symbol)
