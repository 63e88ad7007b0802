-- Each company with its latest cleaned bar and its latest annual report.
WITH bars AS (
    SELECT * FROM (${silver_market_data}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
),
years AS (
    SELECT * FROM (${current_reports}) WHERE report_type = 'ANNUAL'
    QUALIFY fiscal_date_ending = max(fiscal_date_ending) OVER (PARTITION BY ticker)
)
SELECT symbol, company_name, sector, industry, market_capitalization,
    trade_date AS last_trade_date, close_price AS last_close, volume AS last_volume,
    fiscal_date_ending, total_revenue, net_income
FROM (${current_companies})
LEFT JOIN bars ON bars.ticker = symbol
LEFT JOIN years ON years.ticker = symbol
