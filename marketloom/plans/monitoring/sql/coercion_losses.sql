-- The source texts behind null number and date cells.
WITH stored AS (
    SELECT 'overview' AS feed, symbol AS entity, raw_payload, to_json(t) AS cells FROM company_overview_raw t
    UNION ALL SELECT 'income', ticker, raw_payload, to_json(t) FROM income_statement_raw t
    UNION ALL SELECT 'indicators', indicator_name, raw_payload, to_json(t) FROM economic_indicators_raw t
),
null_cells AS (
    SELECT *, CASE WHEN json_valid(raw_payload) THEN json_extract(raw_payload, '$.' || member_name) END AS sent
    FROM stored JOIN (${mapped_members}) USING (feed) JOIN (${feed_tables}) USING (feed)
    WHERE json_type(cells, '$.' || column_name) = 'NULL'
)
SELECT target_table AS table_name, column_name, sent ->> '$' AS source_text,
    count(*) AS loss_count, count(DISTINCT entity) AS entity_count
FROM null_cells
WHERE json_type(sent) = 'VARCHAR'
GROUP BY ALL
