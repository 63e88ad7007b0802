-- The five most correlated tickers of the same industry, by brute force.
WITH returns AS (
    SELECT ticker, industry, trade_date, daily_return
    FROM (${daily_returns}) JOIN (${current_companies}) ON symbol = ticker
    WHERE daily_return IS NOT NULL AND industry NOT IN ('', 'None')
),
pairs AS (
    SELECT a.ticker, b.ticker AS peer_ticker, industry, count(*) AS common_days,
        corr(a.daily_return, b.daily_return) AS correlation
    FROM returns a JOIN returns b USING (industry, trade_date)
    WHERE a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(*) >= 60
        AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
SELECT ticker, peer_ticker, industry,
    row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer_ticker)::INT AS peer_rank,
    common_days, correlation
FROM pairs
QUALIFY peer_rank <= 5
