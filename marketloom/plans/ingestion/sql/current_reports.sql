-- The current row of each key of the stored income statements.
SELECT * FROM income_statement_raw
WHERE ticker IS NOT NULL AND fiscal_date_ending IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, report_type, fiscal_date_ending ORDER BY loaded_at DESC) = 1
