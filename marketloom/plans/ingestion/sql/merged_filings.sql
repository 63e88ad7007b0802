-- The raw filings table after both runs, without the runs' ids and times.
SELECT filing_id, ticker, cik, form_type, filed_date, body, sha256(body) AS content_hash,
    CASE WHEN fetched_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 1 ELSE 2 END AS run_no,
    'FILING_REGISTRY' AS source_system
FROM (${latest_fetches})
