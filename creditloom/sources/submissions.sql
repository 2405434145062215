-- Each entered application once, in the shape of a loan.
SELECT DISTINCT
    *, submission_id AS record_id, NULL::VARCHAR AS employment_type, NULL::VARCHAR AS has_dependents
FROM form_applications
