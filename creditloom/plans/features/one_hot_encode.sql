WITH chosen AS ${loans_with_unknown}
SELECT
    record_id, vectors[1] AS education_vec, vectors[2] AS employment_type_vec,
    vectors[3] AS marital_status_vec, vectors[4] AS has_mortgage_vec,
    vectors[5] AS has_dependents_vec, vectors[6] AS loan_purpose_vec, vectors[7] AS has_cosigner_vec
FROM ${encoded_categories}
