-- Every OK overview response, typed.
SELECT response_id, entity, key_entity AS symbol, record ->> '$.AssetType' AS asset_type,
    record ->> '$.Name' AS company_name, record ->> '$.CIK' AS cik, record ->> '$.Exchange' AS exchange_name,
    record ->> '$.Currency' AS currency, record ->> '$.Country' AS country, record ->> '$.Sector' AS sector,
    record ->> '$.Industry' AS industry, ${date_of_text} AS latest_quarter,
    numbers[1] AS market_capitalization, numbers[2] AS peratio, numbers[3] AS eps, numbers[4] AS beta,
    numbers[5] AS fifty_two_week_high, numbers[6] AS fifty_two_week_low, fetched_at
FROM (
    SELECT *, record ->> '$.LatestQuarter' AS text,
        list_transform(
            record ->> ['$.MarketCapitalization', '$.PERatio', '$.EPS', '$.Beta', '$.52WeekHigh', '$.52WeekLow'],
            lambda text: ${number_of_text}) AS numbers
    FROM (${ok_records}) WHERE feed = 'overview'
)
