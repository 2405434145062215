WITH kept AS (
    SELECT loans.*, split
    FROM loans JOIN ${keyed_split_and_folds} USING (record_id)
    WHERE defaulted IN (0, 1) AND split IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loans.loan_id ORDER BY record_id) = 1
), scales AS (
    WITH chosen AS (FROM kept WHERE split = 'train') FROM ${fitted_scales}
), scaled AS (
    WITH chosen AS (FROM kept)
    SELECT
        record_id,
        list(coalesce((x - mean) / deviation, 0) ORDER BY column_no) AS scaled_features
    FROM ${numbers_by_column} LEFT JOIN scales USING (column_no)
    GROUP BY record_id
), classes AS (
    SELECT split, defaulted, max(count(*)) OVER () // count(*) AS copies
    FROM kept
    WHERE split = 'train'
    GROUP BY split, defaulted
)
SELECT
    loan_id, unnest(generate_series(1, coalesce(copies, 1)))::INTEGER AS copy_no, split, defaulted,
    scaled_features
FROM kept JOIN scaled USING (record_id) LEFT JOIN classes USING (split, defaulted)
