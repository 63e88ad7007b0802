-- The rows of the layers that break a rule. A sound build accounts for every bar, so that rule lists none.
WITH ${loaded_tables},
profiles AS (${gold_company_profiles}),
metrics AS (${gold_financial_metrics}),
filings AS (${silver_filings})
SELECT 'bar_has_profile' AS rule_name, 'SILVER' AS layer, ticker AS entity, trade_date AS key_date,
    NULL::TEXT AS report_type, NULL::BIGINT AS filing_id
FROM (${silver_market_data}) ANTI JOIN profiles ON symbol = ticker
UNION ALL SELECT 'filing_has_profile', 'SILVER', ticker, NULL, NULL, filing_id
FROM filings ANTI JOIN profiles ON symbol = ticker
UNION ALL SELECT 'filing_embedded', 'SILVER', ticker, NULL, NULL, filing_id
FROM filings WHERE NOT regexp_matches(clean_text, '[A-Za-z0-9]')
UNION ALL SELECT 'report_has_profile', 'GOLD', ticker, metrics.fiscal_date_ending, report_type, NULL
FROM metrics ANTI JOIN profiles ON symbol = ticker
UNION ALL SELECT 'net_margin_in_range', 'GOLD', ticker, fiscal_date_ending, report_type, NULL
FROM metrics WHERE abs(net_margin) > 1
UNION ALL SELECT 'profile_has_close', 'GOLD', symbol, NULL, NULL, NULL FROM profiles WHERE last_close IS NULL
UNION ALL SELECT 'profile_sector_known', 'GOLD', symbol, NULL, NULL, NULL
FROM profiles WHERE coalesce(sector, '') IN ('', 'None')
