-- Every email with its class and the current model's score.
-- uses: model_scores, current_model, normalize_label
SELECT * FROM model_scores JOIN current_model USING (model_id) JOIN normalize_label ON kind = 'email' AND id = row_id
