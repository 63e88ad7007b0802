-- The first ten repeated keys of each table, with the totals over all.
SELECT table_name,
    row_number() OVER (
        PARTITION BY table_name ORDER BY entity NULLS LAST, key_date NULLS LAST, report_type)::INT AS sample_no,
    entity, key_date, report_type, row_count,
    count(*) OVER (PARTITION BY table_name) AS total_keys,
    sum(row_count - 1) OVER (PARTITION BY table_name)::BIGINT AS surplus_rows
FROM (${duplicate_keys})
QUALIFY sample_no <= 10
