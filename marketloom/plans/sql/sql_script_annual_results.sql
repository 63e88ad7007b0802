-- The current annual reports and the table that each ends up in.
SELECT ticker, fiscal_date_ending,
    CASE WHEN net_income < 0 THEN 'annual_losses' ELSE 'annual_results' END AS table_name,
    total_revenue, net_income
FROM (${current_reports})
WHERE report_type = 'ANNUAL'
