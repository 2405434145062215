-- The well-formed lines of current files that have every value which silver doesn't fill.
SELECT *, (file_name, line_no) AS record_id
FROM ${parsed_lines}
WHERE is_current AND reason IS NULL
    AND list_count([age, loan_amount, credit_score]) = 3
    AND list_count([education, employment_type, marital_status, has_mortgage, has_dependents,
                    loan_purpose, has_cosigner]) = 7
