-- Every record of the OK responses; `is_newest` marks the one that a load keeps for its key.
SELECT *,
    has_key AND row_number() OVER (
        PARTITION BY feed, key_entity, report_type, key_date ORDER BY fetched_at DESC, response_id DESC
    ) = 1 AS is_newest
FROM (${checked_records})
WHERE status = 'OK'
