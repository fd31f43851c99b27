-- uses: model_features, current_model
SELECT id AS request_id, term, n, feature FROM model_features JOIN current_model USING (model_id) WHERE kind = 'request'
