-- The text and label of all labelled sources.
SELECT 'emails' AS source, row_id AS source_id, text, label FROM emails
UNION ALL
SELECT 'short_messages', msg_id, v2, v1 FROM short_messages
UNION ALL
SELECT 'desk_reports', report_id, note, flag::VARCHAR FROM desk_reports
UNION ALL
SELECT 'template_emails', row_id, text, label FROM template_emails
