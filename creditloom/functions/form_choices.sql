-- The choices that the application form offers.
FROM (VALUES
    (10, 'education', ['High School', 'Bachelor', 'Master', 'PhD']),
    (11, 'marital_status', ['Single', 'Married', 'Divorced']),
    (12, 'has_mortgage', ['Yes', 'No']),
    (13, 'loan_purpose', ['Home', 'Other', 'Education', 'Business', 'Auto']),
    (14, 'has_cosigner', ['Yes', 'No'])
) AS choices (column_no, column_name, listed)
