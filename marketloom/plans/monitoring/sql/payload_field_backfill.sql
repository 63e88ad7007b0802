-- Company fields that only the stored payload holds.
WITH parsed AS (
    SELECT symbol, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS payload,
        list_transform(
            payload ->> ['$.SharesOutstanding', '$.DividendYield', '$.Ratings.buy'],
            lambda text: ${number_of_text}) AS numbers,
        CASE WHEN json_type(payload, '$.Listings') = 'ARRAY' THEN json_extract(payload, '$.Listings[*]') END
            AS listings
    FROM (${current_companies})
)
SELECT symbol,
    CASE WHEN json_type(payload, '$.Description') = 'VARCHAR' THEN payload ->> '$.Description' END AS description,
    numbers[1] AS shares_outstanding, numbers[2] AS dividend_yield, numbers[3] AS buy_ratings,
    len(listings)::INT AS listing_count,
    list_filter(listings, lambda listing: json_type(listing) = 'VARCHAR')[1] ->> '$' AS first_listing
FROM parsed
