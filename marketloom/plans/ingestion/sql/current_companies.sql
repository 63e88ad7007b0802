-- The current row of each symbol of the stored overviews.
SELECT * FROM company_overview_raw
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY loaded_at DESC) = 1
