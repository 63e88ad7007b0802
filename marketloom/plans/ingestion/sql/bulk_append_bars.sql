-- A profile of the stored and the delivered bars together.
SELECT ticker, source_system, count(*) AS row_count, count(DISTINCT trade_date) AS date_count,
    count(*) - count(close_price) AS null_close_count, sum(volume)::BIGINT AS total_volume,
    min(trade_date) AS first_date, max(trade_date) AS last_date, max(loaded_at) AS last_loaded_at
FROM (SELECT * FROM stock_prices_raw UNION ALL BY NAME SELECT * FROM market_data_raw)
GROUP BY ticker, source_system
