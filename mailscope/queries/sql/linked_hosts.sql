-- One row per link, with its email and its host.
-- uses: cleaning_steps
WITH links AS (
    SELECT source_id AS row_id, label, unnest(regexp_extract_all(lowered, '(https?://|www\.)[^\s''"<>]*')) AS link
    FROM cleaning_steps
    WHERE source = 'emails'
)
SELECT
    row_id,
    label,
    regexp_extract(regexp_replace(link, '^https?://', ''), '^[^/?#]*') AS authority,
    regexp_extract(regexp_replace(authority, '^.*@', ''), '^[a-z0-9.-]*') AS host_name,
    rtrim(regexp_replace(host_name, '^www\.', ''), '.') AS host
FROM links
WHERE host <> ''
