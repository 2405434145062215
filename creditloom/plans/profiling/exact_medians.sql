WITH chosen AS (FROM loans), grouped AS (
    SELECT
        column_name, x,
        unnest(['all', CASE defaulted WHEN 0 THEN 'repaid' WHEN 1 THEN 'defaulted' END])
            AS loan_group
    FROM ${numbers_by_column} JOIN loans USING (record_id)
)
SELECT column_name, loan_group, count(x) AS value_count, quantile_disc(x, 0.5) AS median_value
FROM (SELECT column_name, unnest(['all', 'repaid', 'defaulted']) AS loan_group FROM ${form_limits})
    LEFT JOIN grouped USING (column_name, loan_group)
GROUP BY column_name, loan_group
