-- uses: label_classes
SELECT row_id, raw_label, label_classes.label
FROM emails JOIN label_classes ON emails.label IS NOT DISTINCT FROM raw_label
