-- The ten best passages of each question by BM25.
SELECT question_id, passage_id, ${rank_by_score} AS hit_rank, score
FROM (${keyword_scores})
QUALIFY hit_rank <= 10
