-- Every record of the responses that pass screening, with the final status of its response.
WITH marked AS (
    SELECT *,
        json_type(record) = 'OBJECT' AND (feed <> 'prices' OR (
            key_date IS NOT NULL
            AND list_has_all(json_keys(record), ['1. open', '2. high', '3. low', '4. close'])
            AND list_bool_and(list_transform(
                record ->> ['$."1. open"', '$."2. high"', '$."3. low"', '$."4. close"'],
                lambda text: text IS NULL OR ${number_of_text} IS NOT NULL))
            AND regexp_full_match(record ->> '$."5. volume"', ' *[+-]?[0-9]+ *')
            AND try_cast(record ->> '$."5. volume"' AS BIGINT) IS NOT NULL)) AS is_sound,
        has_key AND count(*) OVER (PARTITION BY response_id, report_type, key_date) > 1 AS is_repeat
    FROM (${passed_records})
)
SELECT *,
    CASE
        WHEN bool_or(is_sound IS NOT TRUE) OVER response THEN 'BAD_VALUE'
        WHEN bool_or(is_repeat) OVER response THEN 'DUPLICATE_KEY'
        ELSE 'OK'
    END AS status
FROM marked
WINDOW response AS (PARTITION BY response_id)
