-- The BM25 score of every question and passage that share a term.
WITH occurrences AS (
    SELECT passage_id, lower(unnest(regexp_extract_all(passage_text, '[A-Za-z0-9]+'))) AS term
    FROM passage_vectors
),
postings AS (
    SELECT passage_id, term, count(*) AS tf,
        sum(tf) OVER (PARTITION BY passage_id) AS dl, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT passage_id) OVER () AS n, sum(tf) OVER () / n AS avgdl
    FROM occurrences GROUP BY passage_id, term
),
asked AS (
    SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question_text, '[A-Za-z0-9]+'))) AS term
    FROM analyst_questions
)
SELECT question_id, passage_id,
    sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
FROM asked JOIN postings USING (term)
GROUP BY question_id, passage_id
