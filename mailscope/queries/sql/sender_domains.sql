-- The domain of each email that has one, with A to Z in lower case.
SELECT row_id, translate(sender_domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS domain
FROM emails
WHERE sender_domain IS NOT NULL
