-- uses: corpus
SELECT row_id, text_length FROM corpus
