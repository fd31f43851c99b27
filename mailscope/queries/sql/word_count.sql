-- uses: corpus
SELECT row_id, word_count FROM corpus
