-- uses: corpus
SELECT row_id, text AS cleaned_text, text_length, word_count FROM corpus
