SELECT 'loan_updates' AS source_table, update_id AS source_id, * EXCLUDE (update_id)
FROM loan_updates
UNION ALL BY NAME
SELECT 'loans' AS source_table, record_id AS source_id, * EXCLUDE (record_id)
FROM loans
