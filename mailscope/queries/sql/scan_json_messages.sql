-- uses: validate_messages
SELECT request_id, email_text FROM predict_requests JOIN validate_messages USING (request_id)
