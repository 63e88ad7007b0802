-- The closes that are far from the median of their neighbourhood.
SELECT ticker, trade_date, close_price, median(close_price) OVER nearby AS median_close,
    close_price / median_close AS ratio, count(*) OVER nearby::INT AS window_bars
FROM (${silver_market_data})
WINDOW nearby AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY window_bars >= 5 AND (close_price > 2 * median_close OR close_price < median_close / 2)
