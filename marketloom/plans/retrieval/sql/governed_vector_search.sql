-- The ten most similar passages of each question within its filters and its role's grants.
SELECT question_id, passage_id, ${rank_by_score} AS hit_rank, score, q.role_name, filing_id, p.ticker
FROM (${cosine_scores})
JOIN analyst_questions q USING (question_id)
JOIN passage_vectors p USING (passage_id)
SEMI JOIN access_grants g ON g.role_name = q.role_name AND g.ticker = p.ticker AND g.revoked_at IS NULL
WHERE (q.ticker IS NULL OR q.ticker = p.ticker) AND (q.form_type IS NULL OR q.form_type = p.form_type)
QUALIFY hit_rank <= 10
