-- The company table after a load. Loaded rows have a null in place of the run's id and time.
WITH fetched AS (
    SELECT typed.* EXCLUDE (entity, fetched_at),
        record::VARCHAR AS raw_payload, 'MARKET_API' AS source_system, 'OVERVIEW' AS endpoint_name
    FROM (${bronze_company_overviews}) typed JOIN (${ok_records}) USING (response_id)
    WHERE is_newest
)
SELECT * FROM (${current_companies}) ANTI JOIN fetched USING (symbol)
UNION ALL BY NAME
SELECT * FROM fetched
