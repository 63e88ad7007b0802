-- Screening outcomes per feed and UTC hour.
SELECT r.feed, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    count(*) AS response_count,
    count(*) FILTER (status = 'PASSED') AS passed_count,
    count(*) FILTER (status IN ('INFORMATION', 'NOTE')) AS throttled_count,
    count(*) FILTER (status IN ('NO_RESPONSE', 'HTTP_ERROR')) AS transport_count,
    count(*) FILTER (status IN ('BAD_JSON', 'BAD_SHAPE')) AS malformed_count,
    response_count - passed_count >= 2 AND response_count - passed_count > response_count / 4 AS alert
FROM api_responses r JOIN (${response_screening}) USING (response_id)
GROUP BY 1, 2
