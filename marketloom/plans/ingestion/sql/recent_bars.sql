-- The latest 100 delivered bars of each ticker.
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
    row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC)::INT AS recency
FROM (${current_deliveries})
QUALIFY recency <= 100
