-- The indicator table after a load. Loaded rows have a null in place of the run's id and time.
WITH fetched AS (
    SELECT typed.* EXCLUDE (record_no, fetched_at),
        record::VARCHAR AS raw_payload, 'MARKET_API' AS source_system, endpoint AS endpoint_name
    FROM (${bronze_indicator_observations}) typed JOIN (${ok_records}) USING (response_id, record_no)
    WHERE is_newest
)
SELECT * FROM (${current_observations}) ANTI JOIN fetched USING (indicator_name, observation_date)
UNION ALL BY NAME
SELECT * FROM fetched
