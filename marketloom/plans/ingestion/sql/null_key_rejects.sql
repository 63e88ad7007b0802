-- The records of OK responses that have a null in their key.
SELECT response_id, container, record_no, entity,
    CASE
        WHEN key_entity IS NULL THEN 'ticker'
        WHEN feed = 'income' THEN 'fiscal_date_ending'
        ELSE 'observation_date'
    END AS null_column,
    date_text, record::VARCHAR AS raw_payload
FROM (${ok_records})
WHERE NOT has_key
