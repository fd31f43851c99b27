-- uses: normalize_label
SELECT
    row_number() OVER (ORDER BY min(row_id)) AS seen_order,
    raw_label,
    min(row_id) AS first_row_id,
    count(*) AS n,
    label
FROM normalize_label
GROUP BY raw_label, label
