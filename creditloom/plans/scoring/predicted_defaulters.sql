WITH chosen AS (
    FROM loans
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY record_id) = 1
)
SELECT
    loan_id, record_id, loan_amount, p_default,
    row_number() OVER (ORDER BY p_default DESC, record_id) AS risk_rank
FROM ${scored_records}
WHERE is_newest AND p_default > 0.5
