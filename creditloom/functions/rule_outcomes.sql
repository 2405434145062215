-- The outcome of each rule of the form for each record of the relation `chosen`.
SELECT
    record_id, column_no, column_name,
    CASE WHEN x IS NULL THEN 'missing' WHEN x < low THEN 'below' WHEN x > high THEN 'above'
         ELSE 'valid' END AS outcome
FROM ${numbers_by_column} JOIN ${form_limits} USING (column_no, column_name)
UNION ALL
SELECT
    record_id, choices.column_no, column_name,
    CASE WHEN category IS NULL THEN 'missing' WHEN list_contains(listed, category) THEN 'valid'
         ELSE 'unlisted' END
FROM ${categories_by_column} JOIN ${form_choices} AS choices USING (column_name)
