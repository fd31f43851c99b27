-- uses: scoring_texts
SELECT id AS row_id, coalesce(array_to_string(words, ' '), '') AS scoring_text FROM scoring_texts WHERE kind = 'email'
