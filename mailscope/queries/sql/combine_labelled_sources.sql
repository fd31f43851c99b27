-- uses: cleaning_steps
SELECT source, source_id, cleaned AS text, label FROM cleaning_steps WHERE source <> 'template_emails'
