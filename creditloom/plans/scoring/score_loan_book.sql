WITH chosen AS (FROM loans)
SELECT record_id, loan_id, defaulted, p_default, prediction, verdict
FROM ${scored_records}
WHERE is_newest
