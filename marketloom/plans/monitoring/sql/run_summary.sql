-- Successes and failures per feed and day.
SELECT feed, run_date, count(*) FILTER (is_ok) AS success_count, count(*) FILTER (NOT is_ok) AS fail_count,
    count(DISTINCT entity) AS entity_count,
    entity_count - count(DISTINCT entity) FILTER (is_ok) AS failed_entity_count
FROM (${response_outcomes})
GROUP BY feed, run_date
