WITH borrowers AS (FROM loans), vectors AS (
    SELECT [dti, pti, loan_term, credit_utilization] AS numbers FROM ${with_credit_features}
), cells AS (
    SELECT
        ['dti', 'pti', 'loan_term', 'credit_utilization'] AS features,
        i // 4 + 1 AS a, i % 4 + 1 AS b
    FROM range(16) AS cell (i)
)
SELECT
    features[a] AS feature_a, features[b] AS feature_b,
    coalesce(row_count, 0) AS row_count, correlation
FROM cells LEFT JOIN ${correlations} USING (a, b)
