WITH chosen AS (FROM ${loans_with_unknown} WHERE defaulted IN (0, 1))
SELECT
    column_name, category, count(*) AS loan_count, sum(defaulted)::BIGINT AS default_count,
    avg(defaulted) AS default_rate
FROM ${categories_by_column} JOIN chosen USING (record_id)
GROUP BY column_name, category
