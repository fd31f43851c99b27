-- uses: email_scores, request_scores
WITH requests AS (SELECT date_trunc('week', logged_at)::DATE AS week_start, p FROM request_scores WHERE error IS NULL),
weeks AS (SELECT week_start, count(*) AS n_requests, avg(p) AS mean_p FROM requests GROUP BY ALL),
week_bins AS (SELECT week_start, least(floor(p * 10), 9) AS bin, count(*) AS in_week FROM requests GROUP BY ALL),
base_bins AS (SELECT least(floor(p * 10), 9) AS bin, count(*) AS in_base FROM email_scores GROUP BY ALL),
shares AS (
    SELECT
        *,
        (coalesce(in_week, 0) + 1) / (n_requests + 10) AS w,
        (coalesce(in_base, 0) + 1) / (SELECT count(*) + 10 FROM emails) AS b
    FROM (SELECT *, unnest(range(10)) AS bin FROM weeks)
    LEFT JOIN week_bins USING (week_start, bin)
    LEFT JOIN base_bins USING (bin)
)
SELECT week_start, n_requests, any_value(mean_p) AS mean_p, sum((w - b) * ln(w / b)) AS drift FROM shares GROUP BY ALL
