-- Each cleaned close with the last known national series.
WITH known AS (
    SELECT indicator_name AS name, observation_date AS since, observation_value AS level
    FROM (${current_observations}) WHERE observation_value IS NOT NULL
)
SELECT ticker, trade_date, close_price, c.level AS cpi, u.level AS unemployment_rate, g.level AS real_gdp,
    CASE WHEN c.level > 0
        THEN close_price * (SELECT arg_max(level, since) FROM known WHERE name = 'CPI') / c.level
    END AS real_close
FROM (${silver_market_data})
ASOF LEFT JOIN (SELECT * FROM known WHERE name = 'CPI') c ON trade_date >= c.since
ASOF LEFT JOIN (SELECT * FROM known WHERE name = 'UNEMPLOYMENT_RATE') u ON trade_date >= u.since
ASOF LEFT JOIN (SELECT * FROM known WHERE name = 'REAL_GDP') g ON trade_date >= g.since
