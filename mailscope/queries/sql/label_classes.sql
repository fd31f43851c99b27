-- The class of every raw label, and the rule that gives it.
-- uses: raw_sources
SELECT
    raw_label,
    trim(regexp_replace(lower(raw_label), '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g'), ' ') AS spelling,
    CASE
        WHEN spelling IN ('spam', 'phishing', 'phish', '1', 'yes', 'true', 'y', 'positive', '1.0') THEN 1
        WHEN spelling IN ('ham', 'safe', 'legitimate', '0', 'no', 'false', 'n', 'negative', '0.0') THEN 0
    END AS listed,
    CASE
        WHEN regexp_full_match(regexp_replace(spelling, '\d(_?\d)*', '0', 'g'), '[+-]?(0\.?0?|\.0)(e[+-]?0)?')
        THEN try_cast(replace(spelling, '_', '') AS DOUBLE)
    END AS number,
    CASE WHEN abs(number) < 2 ** 63 THEN trunc(number)::BIGINT END AS whole_number,
    coalesce(listed, whole_number, 0) AS label,
    CASE
        WHEN listed IS NOT NULL THEN 'listed'
        WHEN whole_number IS NOT NULL THEN 'number'
        WHEN coalesce(spelling, '') = '' THEN 'missing'
        ELSE 'unknown'
    END AS label_kind
FROM (
    SELECT label AS raw_label FROM raw_sources
    UNION
    SELECT label FROM label_reviews
    UNION
    SELECT label FROM request_feedback
)
