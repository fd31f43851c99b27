-- uses: email_scores
SELECT row_id, is_phishing::INT AS predicted FROM email_scores
