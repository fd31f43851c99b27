SELECT msg_id AS row_id, v2 AS text, v1 AS label FROM short_messages
