SELECT * FROM emails ORDER BY row_id LIMIT 2
