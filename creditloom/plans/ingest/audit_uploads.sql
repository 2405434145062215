SELECT
    file_name, uploaded_at,
    count(*) AS received_lines,
    max(lines.sent_lines) AS sent_lines,
    max(lines.sent_lines) - count(*) AS lost_lines,
    any_value(lines.header_ok) AS header_ok,
    count(*) FILTER (line_no > 1 AND reason IS NULL) AS good_lines,
    count(reason) AS bad_lines,
    any_value(lines.is_current) AS is_current
FROM ${split_lines} AS lines LEFT JOIN ${parsed_lines} USING (file_name, uploaded_at, line_no)
GROUP BY file_name, uploaded_at
