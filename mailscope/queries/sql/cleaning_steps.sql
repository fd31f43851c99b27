-- Every message after each step of the corpus cleaner.
-- uses: raw_sources, label_classes
SELECT
    source,
    source_id,
    label_classes.label,
    regexp_replace(lower(coalesce(text, '')), '[\t\v\f\r\x1c-\x1f\x85\pZ]', ' ', 'g') AS lowered,
    regexp_replace(lowered, '(http|www)\S+', '', 'g') AS unlinked,
    regexp_replace(unlinked, '<[^>\n]*>', '', 'g') AS untagged,
    regexp_replace(untagged, '\S*@\S*', '', 'g') AS unaddressed,
    trim(regexp_replace(regexp_replace(unaddressed, '[^a-z\s]', '', 'g'), '\s+', ' ', 'g')) AS cleaned
FROM raw_sources JOIN label_classes ON raw_sources.label IS NOT DISTINCT FROM raw_label
