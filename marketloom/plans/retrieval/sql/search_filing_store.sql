-- The ten permitted chunks whose hashed terms are most like each question's.
WITH terms AS (
    SELECT question_id, lower(unnest(regexp_extract_all(question_text, '[A-Za-z0-9]+'))) AS term FROM analyst_questions
),
asked AS (
    SELECT question_id, ('0x' || md5(term)[:8])::BIGINT % 256 AS bucket,
        (count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY question_id)))::FLOAT::DOUBLE AS weight
    FROM terms GROUP BY question_id, bucket
),
store AS (
    SELECT filing_id, chunk_no, chunk_text, filings.ticker, form_type, embedding::DOUBLE[] AS vector,
        list_dot_product(vector, vector) AS square
    FROM (${embedded_chunks}) JOIN (${silver_filings}) filings USING (filing_id) WHERE term_count > 0
),
scores AS (
    SELECT question_id, filing_id, chunk_no, sum(weight * value) / sqrt(sum(weight * weight) * square) AS score
    FROM asked JOIN (
        SELECT filing_id, chunk_no, square, unnest(range(256)) AS bucket, unnest(vector) AS value FROM store
    ) USING (bucket)
    GROUP BY question_id, filing_id, chunk_no, square
)
SELECT question_id, filing_id, chunk_no,
    row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, filing_id, chunk_no)::INT AS hit_rank,
    score, c.ticker, chunk_text
FROM scores JOIN store c USING (filing_id, chunk_no) JOIN analyst_questions q USING (question_id)
SEMI JOIN access_grants g ON g.role_name = q.role_name AND g.ticker = c.ticker AND g.revoked_at IS NULL
WHERE score > 0 AND (q.ticker IS NULL OR q.ticker = c.ticker) AND (q.form_type IS NULL OR q.form_type = c.form_type)
QUALIFY hit_rank <= 10
