-- The quality of each method's hits for each question that has a relevant passage.
WITH verdicts AS (${final_verdicts}),
hits AS (
    SELECT 'vector' AS search_method, question_id, passage_id, hit_rank FROM (${vector_search})
    UNION ALL SELECT 'keyword', question_id, passage_id, hit_rank FROM (${keyword_search})
    UNION ALL SELECT 'hybrid', question_id, passage_id, hit_rank FROM (${hybrid_search})
),
expected AS (
    SELECT unnest(['vector', 'keyword', 'hybrid']) AS search_method, question_id, count(*) AS relevant_count
    FROM verdicts SEMI JOIN analyst_questions USING (question_id)
    WHERE relevant = 1
    GROUP BY question_id
)
SELECT search_method, question_id, relevant_count,
    count(relevant) AS judged_hits, count(*) FILTER (relevant = 1) AS relevant_hits,
    relevant_hits / 10 AS precision_at_10, relevant_hits / relevant_count AS recall_at_10,
    coalesce(1 / min(hit_rank) FILTER (relevant = 1), 0) AS reciprocal_rank,
    coalesce(sum(relevant / log2(hit_rank + 1)), 0)
        / list_sum(list_transform(range(least(10, relevant_count)), lambda i: 1 / log2(i + 2))) AS ndcg_at_10
FROM expected
LEFT JOIN hits USING (search_method, question_id)
LEFT JOIN verdicts USING (question_id, passage_id)
GROUP BY search_method, question_id, relevant_count
