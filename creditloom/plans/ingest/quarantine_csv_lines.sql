SELECT file_name, uploaded_at, line_no, line_text, reason, bad_column
FROM ${parsed_lines}
WHERE reason IS NOT NULL
