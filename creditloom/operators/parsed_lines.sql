-- Every data line with its typed loan columns, or the reason why it isn't a loan.
WITH typed AS (
    SELECT
        *,
        [CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN TRY_CAST(f AS INTEGER) END
         FOR f IN fields] AS ints,
        [CASE WHEN regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                   AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END
         FOR f IN fields] AS doubles,
        [nullif(f, '') FOR f IN fields] AS texts
    FROM ${split_lines}
    WHERE line_no > 1
), checked AS (
    SELECT
        *,
        CASE
            WHEN NOT header_ok OR len(fields) IS DISTINCT FROM 18 THEN NULL
            WHEN fields[2] <> '' AND ints[2] IS NULL THEN 'Age'
            WHEN fields[3] <> '' AND ints[3] IS NULL THEN 'Income'
            WHEN fields[4] <> '' AND ints[4] IS NULL THEN 'LoanAmount'
            WHEN fields[5] <> '' AND ints[5] IS NULL THEN 'CreditScore'
            WHEN fields[6] <> '' AND ints[6] IS NULL THEN 'MonthsEmployed'
            WHEN fields[7] <> '' AND ints[7] IS NULL THEN 'NumCreditLines'
            WHEN fields[8] <> '' AND doubles[8] IS NULL THEN 'InterestRate'
            WHEN fields[9] <> '' AND ints[9] IS NULL THEN 'LoanTerm'
            WHEN fields[10] <> '' AND doubles[10] IS NULL THEN 'DTIRatio'
            WHEN fields[18] <> '' AND ints[18] IS NULL THEN 'Default'
        END AS bad_column
    FROM typed
)
SELECT
    file_name, uploaded_at, line_no, line_text, is_current, bad_column,
    CASE
        WHEN NOT header_ok THEN 'header'
        WHEN len(fields) IS DISTINCT FROM 18 THEN 'shape'
        WHEN bad_column IS NOT NULL THEN 'type'
    END AS reason,
    texts[1] AS loan_id, ints[2] AS age, ints[3] AS income, ints[4] AS loan_amount,
    ints[5] AS credit_score, ints[6] AS months_employed, ints[7] AS num_credit_lines,
    doubles[8] AS interest_rate, ints[9] AS loan_term, doubles[10] AS dti_ratio,
    texts[11] AS education, texts[12] AS employment_type, texts[13] AS marital_status,
    texts[14] AS has_mortgage, texts[15] AS has_dependents, texts[16] AS loan_purpose,
    texts[17] AS has_cosigner, ints[18] AS defaulted
FROM checked
