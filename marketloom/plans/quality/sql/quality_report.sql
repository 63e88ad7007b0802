-- The failures of the standard rules.
WITH tables AS (
    SELECT 'market_data_raw' AS table_name, count(*) AS rows_checked, MAP {
        'close_not_null': count(*) FILTER (close_price IS NULL),
        'close_positive': count(*) FILTER (close_price <= 0),
        'high_not_below_low': count(*) FILTER (high_price < low_price),
        'ticker_pattern': count(*) FILTER (NOT regexp_full_match(ticker, '[A-Z0-9.]+')),
        'bar_company_known': count(*) FILTER (ticker NOT IN (SELECT symbol FROM company_overview_raw))
    } AS failures
    FROM market_data_raw
    UNION ALL
    SELECT 'company_overview_raw', count(*), MAP {
        'symbol_unique': count(*) FILTER (copies > 1),
        'cik_pattern': count(*) FILTER (NOT regexp_full_match(cik, '[0-9]{10}'))
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS copies FROM company_overview_raw)
    UNION ALL
    SELECT 'income_statement_raw', count(*), MAP {
        'fiscal_date_not_null': count(*) FILTER (fiscal_date_ending IS NULL),
        'report_type_accepted': count(*) FILTER (report_type NOT IN ('ANNUAL', 'QUARTERLY')),
        'currency_accepted': count(*) FILTER (reported_currency NOT IN ('USD', 'EUR', 'JPY')),
        'revenue_not_negative': count(*) FILTER (total_revenue < 0),
        'report_company_known': count(ticker) FILTER (ticker NOT IN (SELECT symbol FROM company_overview_raw))
    }
    FROM income_statement_raw
    UNION ALL
    SELECT 'economic_indicators_raw', count(*), MAP {'value_not_null': count(*) - count(observation_value)}
    FROM economic_indicators_raw
)
SELECT rule_name, table_name, rows_checked, failures[rule_name] AS rows_failed, rows_failed = 0 AS passed
FROM (SELECT *, unnest(map_keys(failures)) AS rule_name FROM tables)
