-- The rows of the relation `chosen` that lie within 0.05 to 2 times each successive median.
WITH by_age AS (
    FROM chosen QUALIFY age BETWEEN quantile_disc(age, 0.5) OVER () / 20
        AND 2.0 * quantile_disc(age, 0.5) OVER ()
), by_income AS (
    FROM by_age QUALIFY income BETWEEN quantile_disc(income, 0.5) OVER () / 20
        AND 2.0 * quantile_disc(income, 0.5) OVER ()
), by_amount AS (
    FROM by_income QUALIFY loan_amount BETWEEN quantile_disc(loan_amount, 0.5) OVER () / 20
        AND 2.0 * quantile_disc(loan_amount, 0.5) OVER ()
), by_score AS (
    FROM by_amount QUALIFY credit_score BETWEEN quantile_disc(credit_score, 0.5) OVER () / 20
        AND 2.0 * quantile_disc(credit_score, 0.5) OVER ()
)
FROM by_score QUALIFY months_employed BETWEEN quantile_disc(months_employed, 0.5) OVER () / 20
    AND 2.0 * quantile_disc(months_employed, 0.5) OVER ()
