-- Each response's screening status, and the service's message where it throttled the call.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_responses
),
screened AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'NO_RESPONSE'
            WHEN http_status BETWEEN 400 AND 599 THEN 'HTTP_ERROR'
            WHEN document IS NULL THEN 'BAD_JSON'
            WHEN json_exists(document, '$.Information') THEN 'INFORMATION'
            WHEN json_exists(document, '$.Note') THEN 'NOTE'
            WHEN feed = 'prices' AND json_type(document, '$."Time Series (Daily)"') = 'OBJECT'
              OR feed = 'overview' AND json_type(document, '$.Symbol') = 'VARCHAR'
                                   AND (document ->> '$.Symbol') <> ''
              OR feed = 'income' AND json_type(document, '$.annualReports') = 'ARRAY'
                                 AND json_type(document, '$.quarterlyReports') = 'ARRAY'
              OR feed = 'indicators' AND json_type(document, '$.data') = 'ARRAY' THEN 'PASSED'
            ELSE 'BAD_SHAPE'
        END AS status,
        CASE status WHEN 'INFORMATION' THEN '$.Information' WHEN 'NOTE' THEN '$.Note' END AS path
    FROM parsed
)
SELECT response_id, feed, entity, status,
    CASE WHEN json_type(document, path) = 'VARCHAR' THEN document ->> path END AS message
FROM screened
