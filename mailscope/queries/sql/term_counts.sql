-- How often each message holds each word.
-- uses: scoring_texts
SELECT kind, id, term, count(*) AS n FROM (SELECT kind, id, unnest(words) AS term FROM scoring_texts) GROUP BY ALL
