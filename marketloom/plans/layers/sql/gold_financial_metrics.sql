-- Margins, and growth over the report of the same month a year before.
WITH reports AS (${current_reports})
SELECT r.ticker, r.report_type, r.fiscal_date_ending, r.reported_currency, r.total_revenue, r.net_income,
    r.gross_profit / nullif(r.total_revenue, 0) AS gross_margin,
    r.operating_income / nullif(r.total_revenue, 0) AS operating_margin,
    r.ebitda / nullif(r.total_revenue, 0) AS ebitda_margin,
    r.net_income / nullif(r.total_revenue, 0) AS net_margin,
    CASE WHEN base.total_revenue > 0 THEN r.total_revenue / base.total_revenue - 1 END AS revenue_growth,
    CASE WHEN base.net_income > 0 THEN r.net_income / base.net_income - 1 END AS net_income_growth
FROM reports r
LEFT JOIN reports base
    ON base.ticker = r.ticker AND base.report_type = r.report_type
    AND date_diff('month', base.fiscal_date_ending, r.fiscal_date_ending) = 12
QUALIFY row_number() OVER (
    PARTITION BY r.ticker, r.report_type, r.fiscal_date_ending ORDER BY base.fiscal_date_ending DESC) = 1
