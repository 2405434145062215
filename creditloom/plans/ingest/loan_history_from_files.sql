SELECT
    row_number() OVER (ORDER BY uploaded_at, file_name, line_no) AS record_id,
    * EXCLUDE (file_name, uploaded_at, line_no, line_text, is_current, bad_column, reason)
FROM ${parsed_lines}
WHERE is_current AND reason IS NULL
