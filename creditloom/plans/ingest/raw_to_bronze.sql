SELECT file_name, line_no, uploaded_at, line_text
FROM loan_csv_lines
QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY file_name)
