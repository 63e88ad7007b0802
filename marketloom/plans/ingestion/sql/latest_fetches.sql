-- The last fetch of each filing.
SELECT * FROM filing_documents
QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY fetched_at DESC) = 1
