-- What each day's load does to each table.
WITH runs AS (
    SELECT run_date, feed, target_table AS table_name, count(*) FILTER (NOT is_ok) AS rejected_responses
    FROM (${response_outcomes}) JOIN (${feed_tables}) USING (feed)
    GROUP BY ALL
),
stored AS (
    SELECT DISTINCT table_name, (entity, key_date, report_type) AS row_key FROM (${stored_keys}) WHERE has_key
),
records AS (
    SELECT feed, has_key, (key_entity, key_date, report_type) AS row_key,
        (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date,
        run_date = min(run_date) OVER (PARTITION BY feed, row_key) AS is_first_day
    FROM (${ok_records})
),
entries AS (
    SELECT run_date, runs.table_name,
        count(DISTINCT r.row_key) FILTER (has_key AND is_first_day AND s.table_name IS NULL) AS inserted_count,
        count(DISTINCT r.row_key) FILTER (has_key) - inserted_count AS updated_count,
        rejected_responses, count(*) FILTER (NOT has_key) AS rejected_rows
    FROM runs
    LEFT JOIN records r USING (feed, run_date)
    LEFT JOIN stored s ON s.table_name = runs.table_name AND s.row_key IS NOT DISTINCT FROM r.row_key
    GROUP BY run_date, runs.table_name, rejected_responses
)
SELECT *,
    (SELECT count(*) FROM stored WHERE stored.table_name = entries.table_name)
        + sum(inserted_count) OVER (PARTITION BY table_name ORDER BY run_date)::BIGINT AS keys_after
FROM entries
