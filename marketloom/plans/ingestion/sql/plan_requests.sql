-- The requests that the stored tables call for, and those of the manifest.
WITH tickers AS (
    SELECT DISTINCT translate(trim(entity, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM (${stored_keys})
    WHERE table_name IN ('stock_prices_raw', 'company_overview_raw', 'income_statement_raw')
),
needed AS (
    SELECT unnest(['prices', 'overview', 'income']) AS feed, name AS entity,
        unnest(['TIME_SERIES_DAILY', 'OVERVIEW', 'INCOME_STATEMENT']) AS endpoint, NULL AS series_interval
    FROM tickers WHERE name <> ''
    UNION ALL
    SELECT 'indicators', indicator_name, endpoint_name, series_interval
    FROM economic_indicators_raw
    QUALIFY row_number() OVER (
        PARTITION BY indicator_name ORDER BY loaded_at DESC, endpoint_name DESC, series_interval DESC) = 1
)
SELECT DISTINCT *, true AS is_listed FROM request_manifest
UNION ALL
SELECT *, false FROM (SELECT * FROM needed EXCEPT SELECT * FROM request_manifest)
