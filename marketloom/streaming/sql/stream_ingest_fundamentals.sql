-- The rows of the three merged tables in brief.
SELECT 'company_overview_raw' AS table_name, symbol AS entity, NULL::DATE AS key_date,
    NULL::VARCHAR AS report_type, market_capitalization AS main_value, response_id
FROM (${merged_companies})
UNION ALL
SELECT 'income_statement_raw', ticker, fiscal_date_ending, report_type, total_revenue, response_id
FROM (${merged_reports})
UNION ALL
SELECT 'economic_indicators_raw', indicator_name, observation_date, NULL, observation_value, response_id
FROM (${merged_observations})
