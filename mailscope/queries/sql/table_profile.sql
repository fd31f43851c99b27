WITH filled AS (
    UNPIVOT (SELECT 'emails' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM emails)
    ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
    UNION ALL
    UNPIVOT (SELECT 'short_messages' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM short_messages)
    ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
    UNION ALL
    UNPIVOT (SELECT 'desk_reports' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM desk_reports)
    ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
SELECT
    table_name,
    ordinal_position AS column_no,
    column_name,
    n_rows,
    (count(*) OVER (PARTITION BY table_name))::INT AS n_columns,
    n_rows - n_filled AS n_null
FROM filled JOIN information_schema.columns USING (table_name, column_name)
