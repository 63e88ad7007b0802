-- The differences between the cleaned bars before December 2024 and now.
WITH early AS (SELECT * FROM market_data_raw WHERE loaded_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
earlier AS (WITH market_data_raw AS (SELECT * FROM early) SELECT * FROM (${silver_market_data}))
SELECT ticker, trade_date,
    CASE WHEN o.volume IS NULL THEN 'INSERT' WHEN n.volume IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
    o.open_price AS old_open, o.high_price AS old_high, o.low_price AS old_low, o.close_price AS old_close,
    o.volume AS old_volume,
    n.open_price AS new_open, n.high_price AS new_high, n.low_price AS new_low, n.close_price AS new_close,
    n.volume AS new_volume
FROM earlier o FULL JOIN (${silver_market_data}) n USING (ticker, trade_date)
WHERE (old_open, old_high, old_low, old_close, old_volume)
    IS DISTINCT FROM (new_open, new_high, new_low, new_close, new_volume)
