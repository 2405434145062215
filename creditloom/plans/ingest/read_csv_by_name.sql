WITH current_lines AS (
    FROM ${split_lines} WHERE is_current
), wanted AS (
    SELECT [
        'LoanID', 'Age', 'Income', 'LoanAmount', 'CreditScore', 'MonthsEmployed', 'NumCreditLines',
        'InterestRate', 'LoanTerm', 'DTIRatio', 'Education', 'EmploymentType', 'MaritalStatus',
        'HasMortgage', 'HasDependents', 'LoanPurpose', 'HasCoSigner', 'Default'
    ] AS names
), typed AS (
    SELECT
        file_name, line.line_no, names,
        [nullif(line.fields[list_position(header.fields, name)], '') FOR name IN names] AS texts,
        [CASE WHEN regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                   AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END
         FOR f IN texts] AS numbers
    FROM current_lines AS line JOIN current_lines AS header USING (file_name), wanted
    WHERE header.line_no = 1
        AND len(line.fields) = len(header.fields)
        AND line.line_text <> header.line_text
)
SELECT
    file_name, line_no, texts[1] AS loan_id, numbers[2] AS age, numbers[3] AS income,
    numbers[4] AS loan_amount, numbers[5] AS credit_score, numbers[6] AS months_employed,
    numbers[7] AS num_credit_lines, numbers[8] AS interest_rate, numbers[9] AS loan_term,
    numbers[10] AS dti_ratio, texts[11] AS education, texts[12] AS employment_type,
    texts[13] AS marital_status, texts[14] AS has_mortgage, texts[15] AS has_dependents,
    texts[16] AS loan_purpose, texts[17] AS has_cosigner, numbers[18] AS defaulted,
    [names[i] FOR i IN range(2, 11) || [18] IF texts[i] IS NOT NULL AND numbers[i] IS NULL]
        AS unparsed_columns
FROM typed
