-- The chunks of every filing's text, copies included.
SELECT filing_id, chunk_no::INT AS chunk_no, ticker, fetched_at, (160 * chunk_no + 1)::INT AS first_word,
    len(words[first_word:first_word + 199])::INT AS word_count,
    array_to_string(words[first_word:first_word + 199], ' ') AS chunk_text
FROM (
    SELECT *, string_split(clean_text, ' ') AS words, unnest(range(len(words) // 160 + 1)) AS chunk_no
    FROM (${filing_texts})
)
WHERE chunk_no = 0 OR len(words) > 160 * chunk_no + 40
