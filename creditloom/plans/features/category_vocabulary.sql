WITH chosen AS (FROM loans)
SELECT * EXCLUDE (size) FROM ${vocabulary}
