SELECT
    min(record_id) AS first_record_id, loan_id, count(*) AS row_count,
    count(DISTINCT content) AS version_count, count(*) OVER () AS duplicate_ids
FROM (SELECT record_id, loan_id, struct_pack(*COLUMNS(* EXCLUDE (record_id))) AS content FROM loans)
GROUP BY loan_id
HAVING count(*) > 1
