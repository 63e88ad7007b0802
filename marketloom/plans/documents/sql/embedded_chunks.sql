-- The chunks of every filing's text with their hashed term frequencies.
WITH chunks AS (${text_chunks}),
terms AS (
    SELECT filing_id, chunk_no, lower(unnest(regexp_extract_all(chunk_text, '[A-Za-z0-9]+'))) AS term FROM chunks
),
counts AS (
    SELECT filing_id, chunk_no, bucket, count(term) AS occurrences
    FROM (SELECT filing_id, chunk_no, unnest(range(256)) AS bucket FROM chunks)
    LEFT JOIN (SELECT *, ('0x' || md5(term)[:8])::BIGINT % 256 AS bucket FROM terms)
        USING (filing_id, chunk_no, bucket)
    GROUP BY ALL
),
vectors AS (
    SELECT filing_id, chunk_no, sum(occurrences)::INT AS term_count,
        list(occurrences ORDER BY bucket) AS counts, greatest(sqrt(sum(occurrences ** 2)), 1) AS norm
    FROM counts GROUP BY ALL
)
SELECT chunks.*, term_count, list_transform(counts, lambda n: (n / norm)::FLOAT) AS embedding
FROM chunks JOIN vectors USING (filing_id, chunk_no)
