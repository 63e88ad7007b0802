-- The cleaned bars that each calling role may see.
SELECT DISTINCT role_name, ticker, trade_date, close_price, volume
FROM (${silver_market_data}) JOIN access_grants USING (ticker)
WHERE revoked_at IS NULL AND role_name IN ('research', 'trainee', 'guest')
