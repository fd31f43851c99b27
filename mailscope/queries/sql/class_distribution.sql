-- uses: class_shares
SELECT
    label,
    n,
    round_even(1000 * n / nullif(sum(n) OVER (), 0), 0) / 10 AS pct,
    (row_number() OVER (ORDER BY n DESC, label))::INT AS size_rank
FROM class_shares
