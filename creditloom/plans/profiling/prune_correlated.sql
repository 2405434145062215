WITH borrowers AS (FROM loans), vectors AS (
    SELECT [age, income, loan_amount, credit_score, months_employed, num_credit_lines,
            interest_rate, loan_term, dti_ratio, pti, credit_utilization, log_income,
            log_loan_amount] AS numbers
    FROM ${with_credit_features}
), repeats AS (
    FROM ${correlations}
    WHERE b < a AND abs(correlation) > 0.85
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY b) = 1
), candidates AS (
    SELECT
        ['age', 'income', 'loan_amount', 'credit_score', 'months_employed', 'num_credit_lines',
         'interest_rate', 'loan_term', 'dti_ratio', 'pti', 'credit_utilization', 'log_income',
         'log_loan_amount'] AS features,
        unnest(range(1, 14)) AS a
)
SELECT
    features[a] AS feature_name, b IS NOT NULL AS dropped,
    features[b] AS redundant_with, correlation
FROM candidates LEFT JOIN repeats USING (a)
