-- The inclusive limits of the application form.
FROM (VALUES
    (1, 'age', 18, 100),
    (2, 'income', 1000, 100000),
    (3, 'loan_amount', 500, 50000),
    (4, 'credit_score', 300, 850),
    (5, 'months_employed', 0, 600),
    (6, 'num_credit_lines', 1, 20),
    (7, 'interest_rate', 0, 30),
    (8, 'loan_term', 6, 360),
    (9, 'dti_ratio', 0, 100)
) AS limits (column_no, column_name, low, high)
