SELECT * REPLACE (
    coalesce(age, quantile_disc(age, 0.5) OVER ()) AS age,
    coalesce(income, quantile_disc(income, 0.5) OVER ()) AS income,
    coalesce(loan_amount, quantile_disc(loan_amount, 0.5) OVER ()) AS loan_amount,
    coalesce(credit_score, quantile_disc(credit_score, 0.5) OVER ()) AS credit_score,
    coalesce(months_employed, quantile_disc(months_employed, 0.5) OVER ()) AS months_employed
)
FROM ${loans_with_unknown}
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY record_id) = 1
