-- uses: corpus
SELECT row_id, unnest(range(word_count))::INT AS pos, unnest(regexp_extract_all(text, '[a-z]+')) AS word FROM corpus
