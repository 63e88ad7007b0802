-- The bars on which the two cleaned price sources disagree, or that one of them lacks.
WITH from_service AS (
    WITH market_data_raw AS (SELECT * FROM stock_prices_raw) SELECT * FROM (${silver_market_data})
)
SELECT ticker, trade_date,
    CASE WHEN count(f.volume) OVER history = 0 THEN 'NEVER_IN_FILES'
         WHEN count(s.volume) OVER history = 0 THEN 'NEVER_IN_SERVICE'
         WHEN trade_date < min(f.trade_date) OVER history THEN 'BEFORE_FILES'
         WHEN trade_date > max(f.trade_date) OVER history THEN 'AFTER_FILES'
         WHEN trade_date < min(s.trade_date) OVER history THEN 'BEFORE_SERVICE'
         WHEN trade_date > max(s.trade_date) OVER history THEN 'AFTER_SERVICE'
         WHEN f.volume IS NULL THEN 'ONLY_SERVICE' WHEN s.volume IS NULL THEN 'ONLY_FILES' ELSE 'DIFFERENT'
    END AS status,
    s.close_price AS service_close, f.close_price AS file_close, s.volume AS service_volume, f.volume AS file_volume,
    f.close_price / s.close_price - 1 AS close_difference
FROM from_service s FULL JOIN (${silver_market_data}) f USING (ticker, trade_date)
WINDOW history AS (PARTITION BY ticker)
QUALIFY (service_close, service_volume) IS DISTINCT FROM (file_close, file_volume)
