-- DuckDB's JSON allows trailing commas, NaN and infinity, so those are looked for outside the strings.
WITH strict_json AS (
    SELECT DISTINCT
        request_id,
        CASE
            WHEN json_valid(payload)
                AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
            THEN payload
        END AS body
    FROM predict_requests
),
members AS (
    SELECT request_id, json_extract(body, '$.*')[-list_position(list_reverse(json_keys(body)), 'email_text')] AS member
    FROM strict_json
)
SELECT
    request_id,
    CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END AS email_text,
    CASE
        WHEN email_text IS NULL THEN 'Invalid payload'
        WHEN regexp_full_match(email_text, '[\t-\r\x1c-\x1f\x85\pZ]*') THEN 'Empty email text'
    END AS error
FROM members
