-- The silver and gold rules applied to the merged tables.
WITH ${loaded_tables},
bar_counts AS (SELECT ticker AS symbol, count(*) AS bars FROM (${silver_market_data}) GROUP BY ticker)
SELECT symbol, company_name, sector, last_trade_date, last_close, coalesce(bars, 0) AS clean_bar_count,
    p.fiscal_date_ending, p.total_revenue, net_margin, revenue_growth
FROM (${gold_company_profiles}) p
LEFT JOIN bar_counts USING (symbol)
LEFT JOIN (${gold_financial_metrics}) m
    ON m.ticker = symbol AND m.report_type = 'ANNUAL' AND m.fiscal_date_ending = p.fiscal_date_ending
