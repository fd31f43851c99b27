-- uses: linked_hosts
SELECT
    host,
    count(*) AS n_links,
    count(DISTINCT row_id) AS n_emails,
    count(DISTINCT row_id) FILTER (label = 1) AS phishing_emails,
    count(DISTINCT row_id) FILTER (label = 0) AS safe_emails
FROM linked_hosts
GROUP BY host
