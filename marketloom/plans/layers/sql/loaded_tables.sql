-- Table expressions that make the merged tables stand in under the stored tables' names.
merged_prices AS (${merged_prices}),
merged_companies AS (${merged_companies}),
merged_reports AS (${merged_reports}),
market_data_raw AS (SELECT * REPLACE (coalesce(loaded_at, 'infinity') AS loaded_at) FROM merged_prices),
company_overview_raw AS (SELECT * FROM merged_companies),
income_statement_raw AS (SELECT * FROM merged_reports)
