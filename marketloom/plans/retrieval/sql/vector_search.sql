-- The ten most similar passages of each question.
SELECT question_id, passage_id, ${rank_by_score} AS hit_rank, score
FROM (${cosine_scores})
QUALIFY hit_rank <= 10
