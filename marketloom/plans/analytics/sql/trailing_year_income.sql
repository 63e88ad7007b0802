-- Twelve-month sums at the end of each quarter.
WITH quarters AS (${kept_quarters})
SELECT q.ticker, q.fiscal_date_ending, q.reported_currency, count(*)::INT AS quarter_count,
    CASE WHEN count(y.total_revenue) = 4 THEN sum(y.total_revenue) END AS ttm_revenue,
    CASE WHEN count(y.net_income) = 4 THEN sum(y.net_income) END AS ttm_net_income,
    ttm_net_income / nullif(ttm_revenue, 0) AS ttm_net_margin
FROM quarters q
JOIN quarters y
    ON y.ticker = q.ticker AND y.reported_currency IS NOT DISTINCT FROM q.reported_currency
    AND date_diff('month', y.fiscal_date_ending, q.fiscal_date_ending) IN (0, 3, 6, 9)
GROUP BY q.ticker, q.fiscal_date_ending, q.reported_currency
