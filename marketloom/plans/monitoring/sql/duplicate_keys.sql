-- The repeated keys of the four merge targets.
SELECT table_name, entity, key_date, report_type, count(*) AS row_count
FROM (${stored_keys})
WHERE table_name <> 'market_data_raw'
GROUP BY ALL
HAVING count(*) > 1
