-- uses: corpus
SELECT row_id, text, label FROM corpus WHERE label = 1
