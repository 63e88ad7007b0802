-- The current quarterly reports; of several that end in one month, the last.
SELECT * FROM (${current_reports})
WHERE report_type = 'QUARTERLY'
QUALIFY fiscal_date_ending = max(fiscal_date_ending) OVER (PARTITION BY ticker, last_day(fiscal_date_ending))
