-- Every delivered line with its unquoted fields (null if badly quoted) and facts about its upload.
SELECT
    *,
    uploaded_at = max(uploaded_at) OVER (PARTITION BY file_name) AS is_current,
    bool_or(
        line_no = 1
        AND line_text = 'LoanID,Age,Income,LoanAmount,CreditScore,MonthsEmployed,NumCreditLines,'
            || 'InterestRate,LoanTerm,DTIRatio,Education,EmploymentType,MaritalStatus,'
            || 'HasMortgage,HasDependents,LoanPurpose,HasCoSigner,Default'
    ) OVER (PARTITION BY file_name, uploaded_at) AS header_ok,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] END AS fields
FROM loan_csv_lines
