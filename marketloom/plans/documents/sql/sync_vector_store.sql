-- The vectors of the cleaned filings, and whether their text was already there before December 2024.
WITH early AS (SELECT * FROM filing_documents WHERE fetched_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
first_run AS (WITH filing_documents AS (SELECT * FROM early) SELECT * FROM (${silver_filings}))
SELECT filing_id, chunk_no, content_hash, embedding,
    CASE WHEN first_run.filing_id IS NULL THEN 2 ELSE 1 END AS embedded_in_run
FROM (${embedded_chunks})
JOIN (${silver_filings}) USING (filing_id)
LEFT JOIN first_run USING (filing_id, content_hash)
