-- The current row of each key of the stored prices.
SELECT * FROM stock_prices_raw
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) = 1
