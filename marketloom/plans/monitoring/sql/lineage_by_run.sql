-- The rows that each run left in each raw table.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, entity, key_date, report_type ORDER BY loaded_at DESC) AS age
    FROM (${stored_keys})
)
SELECT table_name, ingestion_id, source_system, endpoint_name, count(*) AS row_count,
    count(*) FILTER (has_key AND age = 1) AS current_count, count(DISTINCT entity) AS entity_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ranked
GROUP BY ALL
