-- uses: class_corpus
SELECT label, avg_length FROM class_corpus
