-- Each kept word with its email's columns and its place in the corpus.
-- uses: filter_tokens, corpus
SELECT * EXCLUDE (text), (row_id, pos) AS place FROM filter_tokens JOIN corpus USING (row_id)
