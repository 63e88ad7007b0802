-- Each question's permitted hits within 300 words, with the facts of their companies.
WITH counted AS (
    SELECT hits.*, passage_text, len(regexp_extract_all(passage_text, '[^ \t\n\v\f\r]+'))::INT AS word_count
    FROM (${governed_vector_search}) hits JOIN passage_vectors USING (passage_id)
)
SELECT question_id, hit_rank, passage_id, filing_id, ticker, passage_text, word_count,
    sum(word_count) OVER (PARTITION BY question_id ORDER BY hit_rank)::INT AS words_so_far,
    company_name, sector, last_close, total_revenue
FROM counted LEFT JOIN (${gold_company_profiles}) ON symbol = ticker
WHERE word_count > 0
QUALIFY words_so_far <= 300
