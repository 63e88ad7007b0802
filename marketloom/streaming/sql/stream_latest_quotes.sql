-- Each ticker's last delivered bar and the one before it.
SELECT ticker, trade_date, close_price, volume, loaded_at,
    lag(trade_date) OVER history AS previous_date, lag(close_price) OVER history AS previous_close,
    CASE WHEN previous_close > 0 THEN close_price / previous_close - 1 END AS daily_return
FROM (${current_deliveries})
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY lead(trade_date) OVER history IS NULL
