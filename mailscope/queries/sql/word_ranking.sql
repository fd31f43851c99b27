-- uses: word_frequencies
SELECT (row_number() OVER (ORDER BY n DESC, first_row_id, first_pos))::INT AS rank, word, n
FROM word_frequencies
QUALIFY rank <= 20
