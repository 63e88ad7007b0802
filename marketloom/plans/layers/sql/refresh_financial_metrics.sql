-- A full rebuild of the metrics after the income load, marking the tickers with a new or changed report.
WITH merged AS (${merged_reports}),
changed AS (
    SELECT * EXCLUDE (raw_payload, ingestion_id, source_system, endpoint_name, loaded_at, response_id) FROM merged
    EXCEPT
    SELECT * EXCLUDE (raw_payload, ingestion_id, source_system, endpoint_name, loaded_at)
    FROM (${current_reports})
),
metrics AS (WITH income_statement_raw AS (SELECT * FROM merged) SELECT * FROM (${gold_financial_metrics}))
SELECT *, ticker IN (SELECT ticker FROM changed) AS refreshed FROM metrics
