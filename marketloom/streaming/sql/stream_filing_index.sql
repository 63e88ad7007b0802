-- The embedded chunks of each filing's last fetch.
SELECT filing_id, chunk_no, fetched_at, chunk_text, embedding FROM (${embedded_chunks})
