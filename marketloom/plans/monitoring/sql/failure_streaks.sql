-- Runs of two or more failures. Each stretch of responses ends with the success that follows its failures.
WITH stretches AS (
    SELECT *, count(*) FILTER (is_ok) OVER (
        PARTITION BY feed, entity ORDER BY fetched_at DESC, response_id DESC) AS stretch
    FROM (${response_outcomes})
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, feed, entity,
    min(fetched_at) AS started_at, max(fetched_at) FILTER (NOT is_ok) AS ended_at,
    count(*) FILTER (NOT is_ok) AS failure_count,
    count(*) FILTER (status IN ('INFORMATION', 'NOTE')) AS throttled_count,
    last(status ORDER BY fetched_at, response_id) FILTER (NOT is_ok) AS last_status,
    max(fetched_at) FILTER (is_ok) AS recovered_at
FROM stretches
GROUP BY feed, entity, stretch
HAVING failure_count >= 2
