-- Each cleaned bar valued against the trailing results that were 45 days old by then.
WITH companies AS (
    SELECT symbol, CASE WHEN json_valid(raw_payload) THEN raw_payload ->> '$.SharesOutstanding' END AS text,
        ${number_of_text} AS shares
    FROM (${current_companies})
)
SELECT b.ticker, trade_date, fiscal_date_ending,
    CASE WHEN shares > 0 THEN close_price * shares END AS market_value,
    CASE WHEN ttm_revenue > 0 THEN market_value / ttm_revenue END AS price_to_sales,
    CASE WHEN ttm_net_income > 0 THEN market_value / ttm_net_income END AS price_to_earnings
FROM (${silver_market_data}) b
ASOF LEFT JOIN (${trailing_year_income}) r ON r.ticker = b.ticker AND trade_date - 45 >= fiscal_date_ending
LEFT JOIN companies ON symbol = b.ticker
