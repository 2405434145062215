WITH newest AS (
    FROM saved_models ORDER BY model_id DESC LIMIT 1
), terms AS (
    SELECT
        submission_id, intercept, place, name, x,
        CASE WHEN stddevs[place] = 0 THEN 0
             ELSE coefficients[place] * (x - means[place]) / stddevs[place] END AS term
    FROM newest, (
        SELECT
            submission_id,
            unnest(range(1, 10)) AS place,
            unnest(['age', 'income', 'loan_amount', 'credit_score', 'months_employed',
                    'num_credit_lines', 'interest_rate', 'loan_term', 'dti_ratio']) AS name,
            unnest([age, income, loan_amount, credit_score, months_employed,
                    num_credit_lines, interest_rate, loan_term, dti_ratio]) AS x
        FROM (SELECT DISTINCT * FROM form_applications)
    )
)
SELECT
    submission_id,
    1 / (1 + exp(-(intercept + sum(term ORDER BY place)))) AS p_default,
    (p_default > 0.5)::INTEGER AS prediction,
    list(term ORDER BY place) AS contributions,
    coalesce(list(name ORDER BY term DESC, place) FILTER (term > 0), []) AS reasons
FROM terms
GROUP BY submission_id, intercept
HAVING count(*) FILTER (isfinite(x)) = 9
