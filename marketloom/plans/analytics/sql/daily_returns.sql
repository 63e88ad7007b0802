-- Each cleaned bar's return over the ticker's bar before.
SELECT ticker, trade_date, close_price, close_price / lag(close_price) OVER history - 1 AS daily_return,
    row_number() OVER history AS bar_no
FROM (${silver_market_data})
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
