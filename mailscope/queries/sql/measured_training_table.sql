-- uses: corpus
SELECT row_id, text, label, text_length, word_count FROM corpus
