-- The equal-weighted index of each known sector.
SELECT sector, trade_date, count(*) AS member_count,
    count(*) FILTER (daily_return > 0) AS advancers, count(*) FILTER (daily_return < 0) AS decliners,
    avg(daily_return) AS mean_return,
    100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM (${daily_returns}) JOIN (${current_companies}) ON symbol = ticker
WHERE daily_return IS NOT NULL AND sector NOT IN ('', 'None')
GROUP BY sector, trade_date
