-- uses: corpus
SELECT text, label FROM corpus
