-- uses: head_rows, cleaned_preview
SELECT (row_number() OVER (ORDER BY row_id))::INT AS row_no, row_id, text, label, cleaned_preview
FROM head_rows LEFT JOIN cleaned_preview USING (row_id)
