WITH cells AS (
    SELECT
        *,
        low IS NOT NULL OR column_name = 'defaulted' AS is_number,
        CASE WHEN is_number AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN cell::DOUBLE END AS x
    FROM ${loan_cells} LEFT JOIN ${form_limits} USING (column_name)
)
SELECT
    column_name,
    count(x) + count(cell) FILTER (NOT is_number) AS value_count,
    avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value,
    min(cell) FILTER (NOT is_number) AS min_text, max(cell) FILTER (NOT is_number) AS max_text
FROM cells
GROUP BY column_name
