-- How each distinct request of the manifest was answered.
SELECT m.*, count(response_id) AS response_count, count(*) FILTER (is_ok) AS ok_count,
    coalesce(last(status ORDER BY fetched_at, response_id), 'NO_RESPONSE') AS last_status,
    max(fetched_at) FILTER (is_ok) AS last_ok_at, last_status <> 'OK' AS needs_retry
FROM (SELECT DISTINCT * FROM request_manifest) m
LEFT JOIN (${response_outcomes}) r
    ON m.feed = r.feed AND m.entity = r.entity AND m.endpoint = r.endpoint
    AND m.series_interval IS NOT DISTINCT FROM r.series_interval
GROUP BY m.feed, m.entity, m.endpoint, m.series_interval
