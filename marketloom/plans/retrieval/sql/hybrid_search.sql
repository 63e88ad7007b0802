-- The ten best passages of each question by reciprocal rank fusion of two lists of fifty.
WITH by_vector AS (
    SELECT question_id, passage_id, ${rank_by_score} AS vector_rank
    FROM (${cosine_scores}) QUALIFY vector_rank <= 50
),
by_keyword AS (
    SELECT question_id, passage_id, ${rank_by_score} AS keyword_rank
    FROM (${keyword_scores}) QUALIFY keyword_rank <= 50
),
fused AS (
    SELECT *, coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0) AS score
    FROM by_vector FULL JOIN by_keyword USING (question_id, passage_id)
)
SELECT question_id, passage_id, ${rank_by_score} AS hit_rank, score, vector_rank, keyword_rank
FROM fused
QUALIFY hit_rank <= 10
