-- uses: normalize_label
SELECT label, count(*) AS n FROM normalize_label GROUP BY label
