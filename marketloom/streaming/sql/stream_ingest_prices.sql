-- The merged prices with the response behind each.
SELECT * EXCLUDE (ingestion_id, source_system, endpoint_name, loaded_at) FROM (${merged_prices})
