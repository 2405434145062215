SELECT (row_number() OVER (ORDER BY record_id))::INTEGER AS row_no, * FROM loans QUALIFY row_no <= 5
