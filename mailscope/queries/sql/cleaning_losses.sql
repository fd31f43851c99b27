-- uses: cleaning_steps
WITH steps AS (
    SELECT
        label,
        unnest(['link', 'tag', 'address']) AS step,
        unnest([lowered, unlinked, untagged]) AS text_in,
        unnest([unlinked, untagged, unaddressed]) AS text_out,
        unnest([
            regexp_extract_all(lowered, '(http|www)\S+'),
            regexp_extract_all(unlinked, '<[^>\n]*>'),
            regexp_extract_all(untagged, '\S*@\S*')
        ]) AS spans
    FROM range(2) classes(label) LEFT JOIN (FROM cleaning_steps WHERE source = 'emails') USING (label)
),
measured AS (
    SELECT
        label,
        step,
        len(spans) AS n_spans,
        length(regexp_replace(text_in, '[^a-z]+', '', 'g')) AS letters_in,
        length(regexp_replace(text_out, '[^a-z]+', '', 'g')) AS letters_out
    FROM steps
)
SELECT
    label,
    step,
    coalesce(sum(n_spans), 0)::BIGINT AS n_deleted,
    count(*) FILTER (n_spans > 0) AS n_emails,
    coalesce(sum(letters_in - letters_out), 0)::BIGINT AS letters_lost,
    count(*) FILTER (letters_in > 0 AND letters_out = 0) AS n_emptied
FROM measured
GROUP BY ALL
