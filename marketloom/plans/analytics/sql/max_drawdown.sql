-- Each ticker's worst fall from a peak.
WITH bars AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak,
        1 - close_price / peak AS drawdown
    FROM (${silver_market_data})
),
troughs AS (
    SELECT ticker, trade_date AS trough_date, peak AS peak_close FROM bars WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, trade_date) = 1
)
SELECT ticker, count(*) AS bar_count, max(drawdown) AS max_drawdown, peak_close,
    min(trade_date) FILTER (close_price = peak_close) AS peak_date, trough_date,
    min(trade_date) FILTER (trade_date > trough_date AND close_price >= peak_close) AS recovery_date
FROM bars LEFT JOIN troughs USING (ticker)
GROUP BY ticker, peak_close, trough_date
