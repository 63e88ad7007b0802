-- The numbered items of each cleaned filing, found word by word.
WITH words AS (
    SELECT filing_id, unnest(string_split(clean_text, ' ')) AS word, unnest(range(word_count)) AS place
    FROM (${silver_filings})
),
marked AS (
    SELECT *, lead(word) OVER (PARTITION BY filing_id ORDER BY place) AS next_word,
        CASE WHEN regexp_full_match(word, '[Ii][Tt][Ee][Mm]')
              AND regexp_full_match(next_word, '[0-9]{1,2}[A-Z]?\.') THEN rtrim(next_word, '.') END AS code
    FROM words
)
SELECT filing_id, section_no, max(code) AS item_code, string_agg(word, ' ' ORDER BY place) AS section_text,
    count(*)::INT AS word_count
FROM (SELECT *, count(code) OVER (PARTITION BY filing_id ORDER BY place)::INT AS section_no FROM marked)
GROUP BY filing_id, section_no
