-- The reported 52-week range against the cleaned bars.
WITH reported AS (
    SELECT symbol, (loaded_at AT TIME ZONE 'UTC')::DATE AS as_of_date,
        fifty_two_week_high AS reported_high, fifty_two_week_low AS reported_low
    FROM (${current_companies})
)
SELECT reported.*, max(high_price) AS observed_high, min(low_price) AS observed_low, count(ticker) AS bar_count,
    CASE
        WHEN bar_count = 0 OR reported_high IS NULL OR reported_low IS NULL THEN 'UNCHECKED'
        WHEN observed_high > reported_high OR observed_low < reported_low THEN 'OUTSIDE'
        ELSE 'WITHIN'
    END AS status
FROM reported
LEFT JOIN (${silver_market_data}) ON ticker = symbol AND trade_date BETWEEN as_of_date - 363 AND as_of_date
GROUP BY symbol, as_of_date, reported_high, reported_low
