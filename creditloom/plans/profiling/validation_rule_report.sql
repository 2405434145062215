(WITH chosen AS (FROM loans) SELECT 'loans' AS source_table, * FROM ${rule_counts})
UNION ALL
(WITH chosen AS ${submissions} SELECT 'form_applications', * FROM ${rule_counts})
