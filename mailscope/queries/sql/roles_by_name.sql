SELECT msg_id, category, text AS text_orig, v1 AS label, v2 AS text FROM short_messages
