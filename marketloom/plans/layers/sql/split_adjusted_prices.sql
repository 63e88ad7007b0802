-- Each cleaned bar divided by the ratios of the splits after it.
WITH notices AS (
    SELECT translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS standard,
        effective_date, split_ratio
    FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY standard, effective_date ORDER BY announced_at DESC, action_id DESC) = 1
),
factored AS (
    SELECT bars.*, coalesce(product(split_ratio), 1) AS factor
    FROM (${silver_market_data}) bars
    LEFT JOIN (FROM notices WHERE split_ratio > 0 AND isfinite(split_ratio) AND effective_date <= DATE '2024-12-31')
        ON standard = ticker AND effective_date > trade_date
    GROUP BY ALL
),
adjusted AS (
    SELECT ticker, trade_date, open_price / factor AS open_price, high_price / factor AS high_price,
        low_price / factor AS low_price, close_price / factor AS close_price, volume * factor AS volume,
        factor AS split_factor
    FROM factored
)
SELECT *, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return
FROM adjusted
