-- Per record of the relation `chosen`: its seven category indexes and its seven one-hot vectors.
SELECT
    record_id,
    list(category_index ORDER BY column_no) AS category_indexes,
    list([(slot = category_index)::DOUBLE FOR slot IN range(size - 1)] ORDER BY column_no)
        AS vectors
FROM ${categories_by_column} JOIN ${vocabulary} USING (column_name, category)
GROUP BY record_id
