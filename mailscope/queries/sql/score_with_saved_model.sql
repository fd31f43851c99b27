-- uses: email_scores
SELECT row_id, label AS true_class, verdict AS label, confidence, is_phishing FROM email_scores
