-- Every bar of every OK price response.
SELECT response_id, entity AS ticker, key_date AS trade_date,
    (record ->> '$."1. open"')::DOUBLE AS open_price,
    (record ->> '$."2. high"')::DOUBLE AS high_price,
    (record ->> '$."3. low"')::DOUBLE AS low_price,
    (record ->> '$."4. close"')::DOUBLE AS close_price,
    (record ->> '$."5. volume"')::BIGINT AS volume,
    fetched_at
FROM (${ok_records})
WHERE feed = 'prices'
