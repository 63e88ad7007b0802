-- How each observation changed from release to release.
WITH releases AS (
    SELECT *, ${number_of_text} AS released
    FROM (SELECT *, record ->> '$.value' AS text FROM (${ok_records}) WHERE feed = 'indicators' AND has_key)
),
compared AS (
    SELECT *, released <> lag(released) OVER (
        PARTITION BY entity, series_interval, key_date ORDER BY fetched_at, response_id) AS is_revision
    FROM releases WHERE released IS NOT NULL
)
SELECT entity AS indicator_name, series_interval, key_date AS observation_date,
    first(released ORDER BY fetched_at, response_id) AS initial_value,
    last(released ORDER BY fetched_at, response_id) AS latest_value,
    min(released) AS min_value, max(released) AS max_value, count(*) AS release_count,
    count(*) FILTER (is_revision) AS revision_count, max(fetched_at) FILTER (is_revision) AS last_revised_at
FROM compared
GROUP BY entity, series_interval, key_date
