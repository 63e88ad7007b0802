-- The cosine of every question and passage that both have a usable embedding.
WITH usable AS MATERIALIZED (
    SELECT question_id, passage_id, embedding::DOUBLE[] AS vector
    FROM (
        SELECT question_id, embedding FROM analyst_questions
        UNION ALL BY NAME SELECT passage_id, embedding FROM passage_vectors
    )
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT q.question_id, p.passage_id, list_cosine_similarity(q.vector, p.vector) AS score
FROM usable q JOIN usable p ON q.question_id IS NOT NULL AND p.passage_id IS NOT NULL
