-- Each annual revenue against the sum of its quarters.
SELECT y.ticker, y.fiscal_date_ending, y.total_revenue AS annual_revenue,
    count(q.total_revenue)::INT AS quarters_found,
    CASE WHEN quarters_found = 4 THEN sum(q.total_revenue ORDER BY q.fiscal_date_ending) END AS quarter_revenue,
    annual_revenue - quarter_revenue AS difference,
    CASE
        WHEN difference IS NULL THEN 'INCOMPLETE'
        WHEN abs(difference) <= 0.005 * abs(annual_revenue) THEN 'MATCH'
        ELSE 'MISMATCH'
    END AS status
FROM (${current_reports}) y
LEFT JOIN (${kept_quarters}) q
    ON q.ticker = y.ticker AND date_diff('month', q.fiscal_date_ending, y.fiscal_date_ending) IN (0, 3, 6, 9)
WHERE y.report_type = 'ANNUAL'
GROUP BY y.ticker, y.fiscal_date_ending, y.total_revenue
