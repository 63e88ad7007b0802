-- Returns, rolling statistics, and the exponential average by its recursion.
WITH RECURSIVE bars AS MATERIALIZED (${daily_returns}),
smoothed AS (
    SELECT ticker, bar_no, close_price AS ema_20 FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT b.ticker, b.bar_no, 2 / 21 * close_price + 19 / 21 * ema_20
    FROM smoothed s JOIN bars b ON b.ticker = s.ticker AND b.bar_no = s.bar_no + 1
)
SELECT ticker, trade_date, close_price, daily_return,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS sma_20,
    CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent * sqrt(252) END
        AS volatility_20,
    ema_20
FROM bars JOIN smoothed USING (ticker, bar_no)
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
