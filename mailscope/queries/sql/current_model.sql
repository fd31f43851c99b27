SELECT model_id FROM saved_models ORDER BY released_at DESC, model_id DESC LIMIT 1
