-- The stored amounts that the load overwrites with another value.
WITH cells AS (
    SELECT * FROM (
        SELECT *, 'old' AS side FROM (${current_reports})
        UNION ALL BY NAME SELECT *, 'new' AS side FROM (${merged_reports})
    ) UNPIVOT INCLUDE NULLS (amount FOR amount_name IN (
        total_revenue, gross_profit, cost_of_revenue, operating_income, operating_expenses, ebitda, ebit,
        net_income, research_and_development, selling_general_and_admin, interest_expense, income_tax_expense))
)
SELECT ticker, report_type, fiscal_date_ending, amount_name,
    CASE WHEN o.amount IS NULL THEN 'FILLED' WHEN n.amount IS NULL THEN 'ERASED' ELSE 'RESTATED' END
        AS change_kind,
    o.amount AS old_value, n.amount AS new_value,
    (n.amount - o.amount) / nullif(abs(o.amount), 0) AS relative_change
FROM cells o JOIN cells n USING (ticker, report_type, fiscal_date_ending, amount_name)
WHERE o.side = 'old' AND n.side = 'new' AND o.amount IS DISTINCT FROM n.amount
