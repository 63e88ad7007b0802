-- The vector of each chunk of the cleaned filings.
SELECT filing_id, chunk_no, term_count, embedding
FROM (${embedded_chunks}) SEMI JOIN (${silver_filings}) USING (filing_id)
