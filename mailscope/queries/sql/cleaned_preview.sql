-- uses: corpus
SELECT row_id, left(text, 200) AS cleaned_preview FROM corpus ORDER BY row_id LIMIT 1
