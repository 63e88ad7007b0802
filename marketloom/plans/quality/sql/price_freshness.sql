-- How many trading days each listed ticker lags behind.
WITH listed AS (
    SELECT entity AS ticker, max(trade_date) AS last_trade_date, max(loaded_at) AS last_loaded_at
    FROM request_manifest LEFT JOIN stock_prices_raw p ON p.ticker = entity
    WHERE feed = 'prices'
    GROUP BY entity
),
lagging AS (
    SELECT *, CASE WHEN last_trade_date IS NOT NULL THEN (
        SELECT count(DISTINCT trade_date)::INT FROM stock_prices_raw WHERE trade_date > last_trade_date
    ) END AS days_behind
    FROM listed
)
SELECT *,
    CASE WHEN days_behind IS NULL THEN 'MISSING' WHEN days_behind > 5 THEN 'STALE' ELSE 'FRESH' END AS freshness
FROM lagging
