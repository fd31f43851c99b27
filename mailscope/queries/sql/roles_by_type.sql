-- uses: label_classes
SELECT report_id, 'note' AS text_column, 'flag' AS label_column, note AS text, label
FROM desk_reports JOIN label_classes ON flag::VARCHAR IS NOT DISTINCT FROM raw_label
