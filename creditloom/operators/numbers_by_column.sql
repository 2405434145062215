-- The nine numerics of the relation `chosen`, one row per record and column; missing ones are null.
SELECT
    record_id, column_no,
    ['age', 'income', 'loan_amount', 'credit_score', 'months_employed', 'num_credit_lines',
     'interest_rate', 'loan_term', 'dti_ratio'][column_no] AS column_name,
    CASE WHEN isfinite(numbers[column_no]) THEN numbers[column_no] END AS x
FROM (
    SELECT
        record_id,
        [age, income, loan_amount, credit_score, months_employed, num_credit_lines,
         interest_rate, loan_term, dti_ratio]::DOUBLE[] AS numbers,
        unnest(range(1, 10)) AS column_no
    FROM chosen
)
