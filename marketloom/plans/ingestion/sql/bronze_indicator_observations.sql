-- Every observation of every OK indicator response, typed.
SELECT response_id, record_no, entity AS indicator_name, key_date AS observation_date,
    ${number_of_text} AS observation_value, coalesce(nullif(unit, ''), 'UNKNOWN') AS unit, series_interval, fetched_at
FROM (SELECT *, record ->> '$.value' AS text FROM (${ok_records}) WHERE feed = 'indicators')
