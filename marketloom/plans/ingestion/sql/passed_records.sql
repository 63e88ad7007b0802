-- Every record of the responses that pass screening, with the parts of its key.
WITH passed AS MATERIALIZED (
    SELECT r.* FROM api_responses r JOIN (${response_screening}) s USING (response_id) WHERE status = 'PASSED'
),
elements AS (
    SELECT *, unnest(json_extract(json_extract(body, '$.' || container), '$[*]')) AS record,
        unnest(range(json_array_length(body, '$.' || container)::INT))::INT AS record_no
    FROM passed
    JOIN (VALUES ('income', 'annualReports', '$.fiscalDateEnding'),
                 ('income', 'quarterlyReports', '$.fiscalDateEnding'),
                 ('indicators', 'data', '$.date')) AS containers (feed, container, date_path) USING (feed)
),
records AS (
    SELECT *, record ->> date_path AS date_text FROM elements
    UNION ALL BY NAME
    SELECT *, body::JSON AS record FROM passed WHERE feed = 'overview'
    UNION ALL BY NAME
    SELECT *, unnest(json_keys(body, '$."Time Series (Daily)"')) AS date_text,
        unnest(json_extract(body, '$."Time Series (Daily)".*')) AS record
    FROM passed WHERE feed = 'prices'
)
SELECT * EXCLUDE (body, text),
    body ->> '$.unit' AS unit,
    CASE
        WHEN feed = 'overview' THEN body ->> '$.Symbol'
        WHEN feed = 'income' AND json_exists(body, '$.symbol') THEN body ->> '$.symbol'
        ELSE entity
    END AS key_entity,
    CASE container WHEN 'annualReports' THEN 'ANNUAL' WHEN 'quarterlyReports' THEN 'QUARTERLY' END AS report_type,
    ${date_of_text} AS key_date,
    key_entity IS NOT NULL AND (key_date IS NOT NULL OR feed = 'overview') AS has_key
FROM (SELECT *, date_text AS text FROM records)
