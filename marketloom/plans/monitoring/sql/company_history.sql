-- The versions of each symbol's name, exchange, sector and industry.
WITH kept AS (
    SELECT key_entity AS symbol, fetched_at,
        record ->> ['$.Name', '$.Exchange', '$.Sector', '$.Industry'] AS tracked
    FROM (${ok_records})
    WHERE feed = 'overview'
    QUALIFY row_number() OVER (PARTITION BY key_entity, fetched_at ORDER BY response_id DESC) = 1
),
starts AS (
    SELECT * FROM kept
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY symbol ORDER BY fetched_at)
),
versions AS (
    SELECT symbol, row_number() OVER history::INT AS version_no,
        tracked[1] AS company_name, tracked[2] AS exchange_name, tracked[3] AS sector, tracked[4] AS industry,
        fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
    FROM starts
    WINDOW history AS (PARTITION BY symbol ORDER BY fetched_at)
)
SELECT versions.*, count(*) AS response_count
FROM versions JOIN kept USING (symbol)
WHERE fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)
GROUP BY ALL
