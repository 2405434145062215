-- The numerics of the relation `chosen` with means for missing values, truncated for integers.
SELECT
    record_id, column_no,
    coalesce(x, CASE WHEN column_name IN ('interest_rate', 'dti_ratio') THEN avg(x) OVER same_column
                     ELSE trunc(avg(x) OVER same_column) END) AS x
FROM ${numbers_by_column}
WINDOW same_column AS (PARTITION BY column_no)
