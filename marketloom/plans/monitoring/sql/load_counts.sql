-- What became of the records fetched for each feed and entity.
SELECT o.feed, o.entity, count(DISTINCT response_id) FILTER (is_ok) AS ok_responses,
    count(has_key) AS rows_fetched, count(*) FILTER (NOT has_key) AS rows_null_key,
    count(DISTINCT (key_entity, report_type, key_date)) FILTER (has_key) AS rows_staged,
    rows_fetched - rows_null_key - rows_staged AS rows_superseded
FROM (${response_outcomes}) o LEFT JOIN (${ok_records}) USING (response_id)
GROUP BY o.feed, o.entity
