-- The key and lineage of every row of the five raw tables.
SELECT table_name, coalesce(ticker, symbol, indicator_name) AS entity,
    coalesce(trade_date, fiscal_date_ending, observation_date) AS key_date, report_type,
    entity IS NOT NULL AND (key_date IS NOT NULL OR symbol IS NOT NULL) AS has_key,
    ingestion_id, source_system, endpoint_name, loaded_at
FROM (
    SELECT 'stock_prices_raw' AS table_name, * FROM stock_prices_raw
    UNION ALL BY NAME SELECT 'company_overview_raw' AS table_name, * FROM company_overview_raw
    UNION ALL BY NAME SELECT 'income_statement_raw' AS table_name, * FROM income_statement_raw
    UNION ALL BY NAME SELECT 'economic_indicators_raw' AS table_name, * FROM economic_indicators_raw
    UNION ALL BY NAME SELECT 'market_data_raw' AS table_name, * FROM market_data_raw
)
