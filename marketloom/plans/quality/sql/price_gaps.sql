-- The trading days between successive cleaned bars of a ticker.
WITH bars AS (
    SELECT ticker, trade_date, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_date
    FROM (${silver_market_data})
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM bars JOIN (SELECT DISTINCT trade_date AS day FROM bars) ON day > trade_date AND day < next_date
GROUP BY ticker, trade_date
