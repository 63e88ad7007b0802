-- The income table after a load. Loaded rows have a null in place of the run's id and time.
WITH fetched AS (
    SELECT typed.* EXCLUDE (container, record_no, fetched_at),
        record::VARCHAR AS raw_payload, 'MARKET_API' AS source_system, 'INCOME_STATEMENT' AS endpoint_name
    FROM (${bronze_income_reports}) typed JOIN (${ok_records}) USING (response_id, container, record_no)
    WHERE is_newest
)
SELECT * FROM (${current_reports}) ANTI JOIN fetched USING (ticker, report_type, fiscal_date_ending)
UNION ALL BY NAME
SELECT * FROM fetched
