-- The index of every non-null categorical value of the relation `chosen`.
SELECT
    column_name, category, count(*) AS frequency,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER
        AS category_index,
    count(*) OVER (PARTITION BY column_name) AS size
FROM ${categories_by_column}
WHERE category IS NOT NULL
GROUP BY column_name, category
