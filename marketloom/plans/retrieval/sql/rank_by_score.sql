-- An expression: a passage's place among its question's by `score`.
row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, passage_id)::INT
