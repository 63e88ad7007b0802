-- The move of price and sector index across each cleaned filing's date.
WITH bars AS (${silver_market_data}),
levels AS (${sector_index}),
dated AS (
    SELECT filing_id, ticker, form_type, filed_date,
        max(trade_date) FILTER (filed_date - trade_date BETWEEN 1 AND 7) AS before_date,
        min(trade_date) FILTER (trade_date - filed_date BETWEEN 1 AND 7) AS after_date
    FROM (${silver_filings}) LEFT JOIN bars USING (ticker)
    GROUP BY ALL
)
SELECT f.*, a.close_price / b.close_price - 1 AS price_return,
    la.index_level / lb.index_level - 1 AS sector_return
FROM dated f
LEFT JOIN bars b ON b.ticker = f.ticker AND b.trade_date = before_date
LEFT JOIN bars a ON a.ticker = f.ticker AND a.trade_date = after_date
LEFT JOIN (${current_companies}) c ON symbol = f.ticker
LEFT JOIN levels lb ON lb.sector = c.sector AND lb.trade_date = before_date
LEFT JOIN levels la ON la.sector = c.sector AND la.trade_date = after_date
