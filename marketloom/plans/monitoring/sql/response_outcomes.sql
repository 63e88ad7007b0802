-- Every response with its final status and the UTC day of its fetch.
SELECT r.* EXCLUDE (body), status, status = 'OK' AS is_ok, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date
FROM api_responses r JOIN (${response_validation}) USING (response_id)
