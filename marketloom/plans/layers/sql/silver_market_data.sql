-- The latest version of each standardised bar, if it is plausible.
WITH latest AS (
    SELECT *, translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS standard
    FROM market_data_raw
    QUALIFY row_number() OVER (PARTITION BY standard, trade_date ORDER BY loaded_at DESC, ticker) = 1
)
SELECT standard AS ticker, trade_date, open_price, high_price, low_price, close_price, volume, loaded_at
FROM latest
WHERE standard <> '' AND volume >= 0 AND low_price > 0 AND isfinite(high_price)
    AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
