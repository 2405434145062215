WITH chosen AS ${loans_with_unknown}
SELECT
    unnest([0, 1, 2, 3]) AS slot,
    unnest(['dti', 'pti', 'credit_utilization', 'loan_term']) AS column_name,
    NULL::VARCHAR AS category
UNION ALL
SELECT (3 + row_number() OVER (ORDER BY column_no, category_index))::INTEGER, column_name, category
FROM ${vocabulary}
    JOIN (SELECT DISTINCT column_no, column_name FROM ${categories_by_column}) USING (column_name)
WHERE category_index < size - 1
