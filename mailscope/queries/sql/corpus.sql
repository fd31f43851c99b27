-- The emails with cleaned text and label, and the measures of that text.
-- uses: cleaning_steps
SELECT
    emails.* EXCLUDE (text, label),
    cleaned AS text,
    cleaning_steps.label,
    length(cleaned) AS text_length,
    len(regexp_extract_all(cleaned, '[a-z]+')) AS word_count
FROM emails JOIN cleaning_steps ON source = 'emails' AND source_id = row_id
