-- The plain text of each filing's last fetch, where there is any.
WITH stripped AS (
    SELECT *,
        body.regexp_replace('(?s)<!--.*?-->', ' ', 'g')
            .regexp_replace('(?is)<script(>|[\s/]).*?</script\s*>|<style(>|[\s/]).*?</style\s*>', ' ', 'g')
            .regexp_replace('<[^>]*>', ' ', 'g')
            .regexp_extract_all('&(?:amp|lt|gt|quot|#39|nbsp);|&|[^&]+') AS pieces,
        MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&#39;': '''', '&nbsp;': ' '} AS entities
    FROM (${latest_fetches})
)
SELECT filing_id,
    translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker,
    form_type, filed_date, fetched_at,
    list_transform(pieces, lambda piece: coalesce(entities[piece], piece)).array_to_string('')
        .regexp_replace('[ \t\n\v\f\r\x{A0}]+', ' ', 'g').trim(' ') AS clean_text
FROM stripped
WHERE clean_text <> ''
