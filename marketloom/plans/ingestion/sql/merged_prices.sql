-- The price table after a load. Loaded rows have a null in place of the run's id and time.
SELECT * FROM (
    SELECT * FROM (${current_prices})
    UNION ALL BY NAME
    SELECT *, 'MARKET_API' AS source_system, 'TIME_SERIES_DAILY' AS endpoint_name FROM (${bronze_price_bars})
)
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
