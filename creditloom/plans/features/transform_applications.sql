WITH scales AS (WITH chosen AS (FROM loans) FROM ${fitted_scales}),
known AS (WITH chosen AS (FROM loans) FROM ${vocabulary}),
sizes AS (SELECT column_name, count(*) AS unseen_index FROM known GROUP BY column_name),
chosen AS ${submissions},
scaled AS (
    SELECT
        record_id,
        list(coalesce((x - mean) / deviation, 0) ORDER BY column_no) AS scaled_features
    FROM ${numbers_by_column} LEFT JOIN scales USING (column_no)
    GROUP BY record_id
), indexed AS (
    SELECT
        record_id,
        list(coalesce(category_index, unseen_index, 0)::INTEGER ORDER BY column_no)
            AS category_indexes
    FROM ${categories_by_column}
        LEFT JOIN known USING (column_name, category)
        LEFT JOIN sizes USING (column_name)
    WHERE column_name NOT IN ('employment_type', 'has_dependents')
    GROUP BY record_id
)
SELECT record_id AS submission_id, scaled_features, category_indexes
FROM scaled JOIN indexed USING (record_id)
