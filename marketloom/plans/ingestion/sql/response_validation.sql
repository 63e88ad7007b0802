-- Each response's final status, and how many records an OK one has.
WITH verdicts AS (
    SELECT response_id, any_value(status) AS status, count(*) AS records
    FROM (${checked_records}) GROUP BY response_id
)
SELECT response_id, feed, entity,
    CASE
        WHEN s.status <> 'PASSED' THEN s.status
        WHEN records > 0 THEN v.status
        WHEN feed = 'income' THEN 'OK'
        ELSE 'EMPTY'
    END AS status,
    CASE WHEN v.status = 'OK' THEN records ELSE 0 END::INT AS record_count
FROM (${response_screening}) s LEFT JOIN verdicts v USING (response_id)
