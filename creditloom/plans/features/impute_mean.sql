WITH chosen AS (FROM loans), filled AS (
    SELECT record_id, list(x ORDER BY column_no) AS x FROM ${mean_filled} GROUP BY record_id
)
SELECT
    record_id, x[2]::INTEGER AS income_filled, x[5]::INTEGER AS months_employed_filled,
    x[6]::INTEGER AS num_credit_lines_filled, x[7] AS interest_rate_filled,
    x[8]::INTEGER AS loan_term_filled, x[9] AS dti_ratio_filled
FROM filled
