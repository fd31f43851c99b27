-- uses: word_ranking
SELECT *, rank <= 10 AS is_indicator FROM word_ranking
