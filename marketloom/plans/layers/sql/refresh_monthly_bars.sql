-- A full rebuild of the monthly bars, marking the months that the change feed touches.
WITH touched AS (
    SELECT DISTINCT ticker, date_trunc('month', trade_date)::DATE AS month_start FROM (${market_change_feed})
)
SELECT months.*, touched.ticker IS NOT NULL AS refreshed
FROM (${monthly_bars}) months LEFT JOIN touched USING (ticker, month_start)
