-- The loans whose nine numerics are all finite.
FROM loans
WHERE isfinite(interest_rate) AND isfinite(dti_ratio) AND list_count(
    [age, income, loan_amount, credit_score, months_employed, num_credit_lines, loan_term]) = 7
