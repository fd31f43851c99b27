-- uses: word_ranking
SELECT * FROM word_ranking WHERE rank <= 10
