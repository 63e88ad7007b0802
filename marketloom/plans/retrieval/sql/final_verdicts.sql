-- The last yes or no on each question and passage.
SELECT * FROM relevance_labels
WHERE relevant IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY question_id, passage_id ORDER BY judged_at DESC, relevant DESC) = 1
