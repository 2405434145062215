WITH chosen AS ${submissions}, checked AS (
    SELECT
        record_id AS submission_id,
        coalesce(list(column_name ORDER BY column_no) FILTER (outcome <> 'valid'), []) AS violations
    FROM ${rule_outcomes}
    GROUP BY record_id
)
SELECT checked.*, p_default, prediction, verdict
FROM checked LEFT JOIN ${scored_records}
    ON record_id = checked.submission_id AND is_newest AND len(violations) = 0
