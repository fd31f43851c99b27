-- uses: class_shares, kept_words
WITH counts AS (
    SELECT
        word,
        count(DISTINCT row_id) FILTER (label = 1) AS a,
        count(DISTINCT row_id) FILTER (label = 0) AS b,
        (SELECT n::DOUBLE FROM class_shares WHERE label = 1) AS p,
        (SELECT n::DOUBLE FROM class_shares WHERE label = 0) AS s
    FROM kept_words
    GROUP BY word
)
SELECT
    word,
    a AS phishing_emails,
    b AS safe_emails,
    ((a + 1) / (p + 2)) / ((b + 1) / (s + 2)) AS ratio,
    (p + s) * (a * s - b * p) ** 2 / nullif(p * s * (a + b) * (p + s - a - b), 0) AS chi_square
FROM counts
WHERE a + b >= 5
