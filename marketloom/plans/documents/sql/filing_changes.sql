-- Each filing's items beside those of the filing before it.
WITH pairs AS (
    SELECT filing_id, ticker, form_type,
        lag(filing_id) OVER (PARTITION BY ticker, form_type ORDER BY filed_date, filing_id) AS previous_filing_id
    FROM (${silver_filings})
    WHERE ticker IS NOT NULL AND form_type IS NOT NULL AND filed_date IS NOT NULL
    QUALIFY previous_filing_id IS NOT NULL
),
items AS (
    SELECT filing_id AS id, item_code, string_agg(section_text, ' ' ORDER BY section_no) AS text
    FROM (${filing_sections}) WHERE item_code IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *,
        list_transform(regexp_extract_all(coalesce(new_text, ''), '[A-Za-z0-9]+'), lambda t: lower(t)) AS now,
        list_transform(regexp_extract_all(coalesce(old_text, ''), '[A-Za-z0-9]+'), lambda t: lower(t)) AS was
    FROM (SELECT filing_id, item_code, text AS new_text FROM pairs JOIN items ON id = filing_id)
    FULL JOIN (SELECT filing_id, item_code, text AS old_text FROM pairs JOIN items ON id = previous_filing_id)
        USING (filing_id, item_code)
),
counts AS (
    SELECT filing_id, item_code, term, sum(side) AS a, sum(1 - side) AS b
    FROM (
        SELECT filing_id, item_code, unnest(now) AS term, 1 AS side FROM compared
        UNION ALL SELECT filing_id, item_code, unnest(was), 0 FROM compared
    )
    GROUP BY ALL
),
figures AS (
    SELECT filing_id, item_code, sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0) AS similarity,
        count(*) FILTER (b = 0)::INT AS new_terms, count(*) FILTER (a = 0)::INT AS dropped_terms
    FROM counts GROUP BY ALL
)
SELECT filing_id, item_code, previous_filing_id, ticker, form_type,
    CASE WHEN old_text IS NULL THEN 'ADDED' WHEN new_text IS NULL THEN 'REMOVED'
         WHEN new_text = old_text THEN 'UNCHANGED' ELSE 'CHANGED' END AS change_type,
    similarity, new_terms, dropped_terms
FROM compared JOIN figures USING (filing_id, item_code) JOIN pairs USING (filing_id)
