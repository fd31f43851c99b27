-- Emails, their corpus form and accepted requests, each cleaned for scoring.
-- uses: corpus, validate_messages
WITH messages AS (
    SELECT 'email' AS kind, row_id AS id, coalesce(text, '') AS raw FROM emails
    UNION ALL
    SELECT 'corpus', row_id, text FROM corpus
    UNION ALL
    SELECT 'request', request_id, email_text FROM validate_messages WHERE error IS NULL
)
SELECT
    kind,
    id,
    -- Full Unicode rules turn U+0130 into an i and a combining dot; DuckDB would drop the dot.
    regexp_replace(lower(replace(raw, chr(304), 'i' || chr(775))), '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g') AS lowered,
    regexp_replace(regexp_replace(lowered, '<[^>]+>', ' ', 'g'), '(https?://|www\.)\S+', ' url token ', 'g') AS marked,
    regexp_extract_all(marked, '[a-z]+') AS words
FROM messages
