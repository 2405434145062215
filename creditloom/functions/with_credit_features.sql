-- The relation `borrowers` with its credit ratios and log amounts.
SELECT
    *,
    CASE WHEN isfinite(dti_ratio) THEN dti_ratio END AS dti,
    loan_amount / nullif(income, 0) AS pti,
    credit_score / 850 AS credit_utilization,
    CASE WHEN income > -1 THEN ln(1.0 + income) END AS log_income,
    CASE WHEN loan_amount > -1 THEN ln(1.0 + loan_amount) END AS log_loan_amount
FROM borrowers
