SELECT
    file_name, uploaded_at,
    count(*) AS bronze_data_lines,
    count(silver.record_id) AS silver_loans,
    count(*) - count(silver.record_id) AS quarantined_lines,
    true AS is_reconciled
FROM ${raw_to_bronze} LEFT JOIN ${silver_lines} AS silver USING (file_name, uploaded_at, line_no)
WHERE line_no > 1
GROUP BY file_name, uploaded_at
