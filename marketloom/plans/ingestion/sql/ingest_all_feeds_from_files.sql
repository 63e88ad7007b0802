-- Each feed's response counts and the state of its table after the load.
WITH stored AS (
    SELECT 'prices' AS feed, ticker AS entity, trade_date AS day, response_id FROM (${merged_prices})
    UNION ALL SELECT 'overview', symbol, latest_quarter, response_id FROM (${merged_companies})
    UNION ALL SELECT 'income', ticker, fiscal_date_ending, response_id FROM (${merged_reports})
    UNION ALL SELECT 'indicators', indicator_name, observation_date, response_id FROM (${merged_observations})
),
outcomes AS (
    SELECT feed, target_table,
        count(*) FILTER (status = 'OK') AS success_count, count(*) FILTER (status <> 'OK') AS fail_count
    FROM (${feed_tables}) LEFT JOIN (${response_validation}) USING (feed)
    GROUP BY ALL
)
SELECT outcomes.*, count(entity) AS table_rows, count(response_id) AS loaded_rows,
    count(DISTINCT entity) AS entity_count, max(day) AS last_date
FROM outcomes LEFT JOIN stored USING (feed)
GROUP BY ALL
