-- Each ticker's regression on the mean return of all.
WITH returns AS (
    SELECT ticker, daily_return AS own, avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM (${daily_returns}) WHERE daily_return IS NOT NULL
)
SELECT ticker, count(*) AS return_count,
    CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(own, market) END AS beta,
    CASE WHEN count(DISTINCT market) > 1 THEN regr_intercept(own, market) END AS alpha,
    CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT own) > 1 THEN corr(own, market) END AS correlation,
    any_value(companies.beta) AS reported_beta
FROM returns LEFT JOIN (${current_companies}) companies ON symbol = ticker
GROUP BY ticker
HAVING count(*) >= 30
