-- The stored prices after the delivered bars are upserted, with what happened to each key.
WITH target AS (${current_prices}), batch AS (${current_deliveries})
SELECT *, 'KEEP' AS merge_action FROM target ANTI JOIN batch USING (ticker, trade_date)
UNION ALL SELECT *, 'UPDATE' FROM batch SEMI JOIN target USING (ticker, trade_date)
UNION ALL SELECT *, 'INSERT' FROM batch ANTI JOIN target USING (ticker, trade_date)
