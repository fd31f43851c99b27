-- uses: email_scores
SELECT row_id, model_id, p AS p_phishing, is_phishing::INT AS predicted, confidence FROM email_scores
