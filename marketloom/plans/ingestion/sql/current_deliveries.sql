-- The current row of each key of the delivered bars.
SELECT * FROM market_data_raw
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) = 1
