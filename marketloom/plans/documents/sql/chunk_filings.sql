-- The chunks of the cleaned filings.
SELECT * EXCLUDE (fetched_at) FROM (${text_chunks}) SEMI JOIN (${silver_filings}) USING (filing_id)
