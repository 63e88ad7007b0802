-- Each day's bars through the layers, with its rejected responses and its audit entry.
WITH audit AS (
    SELECT run_date AS ledger_date, rejected_responses, inserted_count FROM (${load_audit})
    WHERE table_name = 'stock_prices_raw'
),
${loaded_tables},
raw AS (
    SELECT trade_date AS ledger_date, count(*) AS bars, count(response_id) AS loaded, count(
        DISTINCT translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) AS keys
    FROM merged_prices GROUP BY ALL
),
clean AS (SELECT trade_date AS ledger_date, count(*) AS kept FROM (${silver_market_data}) GROUP BY ALL),
profiles AS (SELECT last_trade_date AS ledger_date, count(*) AS ending FROM (${gold_company_profiles}) GROUP BY ALL)
SELECT ledger_date, coalesce(bars, 0) AS raw_bars, coalesce(loaded, 0) AS loaded_bars, coalesce(kept, 0) AS clean_bars,
    coalesce(keys, 0) - clean_bars AS rejected_bars, coalesce(ending, 0) AS profile_count,
    coalesce(rejected_responses, 0) AS rejected_responses, inserted_count
FROM raw FULL JOIN clean USING (ledger_date) FULL JOIN profiles USING (ledger_date) FULL JOIN audit USING (ledger_date)
WHERE ledger_date IS NOT NULL
