SELECT
    column_name,
    count(record_id) AS total_rows,
    count(record_id) - count(cell) AS null_count,
    null_count / nullif(total_rows, 0) AS null_fraction
FROM ${loan_cells}
GROUP BY column_name
