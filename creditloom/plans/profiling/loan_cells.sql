-- Every value of the 18 loan columns as text, with a row without a record for each column.
WITH texts AS (SELECT record_id, COLUMNS(* EXCLUDE (record_id))::VARCHAR FROM loans)
FROM (FROM texts UNION ALL BY NAME SELECT NULL::BIGINT AS record_id)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (record_id)))
