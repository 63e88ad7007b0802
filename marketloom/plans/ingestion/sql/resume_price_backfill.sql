-- The merged prices, each with the week of the last response that held it.
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
    date_trunc('week', fetched_at AT TIME ZONE 'UTC')::DATE AS run_week
FROM (${merged_prices})
