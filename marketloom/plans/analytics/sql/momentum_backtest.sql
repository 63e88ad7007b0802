-- Five portfolios a month, sorted by the growth of the close from seven to two months before.
WITH closes AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month, arg_max(close_price, trade_date) AS price
    FROM (${split_adjusted_prices}) GROUP BY ALL
),
candidates AS (
    SELECT one.ticker, (one.month + INTERVAL 1 MONTH)::DATE AS month_start, round(two.price / seven.price, 9) AS past,
        held.price / one.price - 1 AS gain
    FROM closes one
    JOIN closes two ON two.ticker = one.ticker AND two.month = one.month - INTERVAL 1 MONTH
    JOIN closes seven ON seven.ticker = one.ticker AND seven.month = one.month - INTERVAL 6 MONTH
    LEFT JOIN closes held ON held.ticker = one.ticker AND held.month = one.month + INTERVAL 1 MONTH
    WHERE one.month < (SELECT max(month) FROM closes)
),
members AS (
    SELECT *, (1 + 5 * (row_number() OVER (PARTITION BY month_start ORDER BY past, ticker) - 1)
        // count(*) OVER (PARTITION BY month_start))::INT AS portfolio
    FROM candidates
),
months AS (
    SELECT now.month_start, now.portfolio, count(*) AS member_count, count(*) - count(was.ticker) AS entered_count,
        count(*) - count(now.gain) AS unpriced_count, avg(coalesce(now.gain, 0)) AS mean_return
    FROM members now LEFT JOIN members was ON was.ticker = now.ticker AND was.portfolio = now.portfolio
        AND was.month_start = now.month_start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY portfolio ORDER BY month_start) AS growth FROM months
