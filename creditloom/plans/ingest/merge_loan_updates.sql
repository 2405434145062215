WITH history AS (
    FROM loans
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY record_id) = 1
), winners AS (
    FROM loan_updates
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (record_id), 'kept' AS merge_action, NULL::BIGINT AS update_id
FROM history ANTI JOIN winners USING (loan_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (changed_at),
    CASE WHEN loan_id IN (SELECT loan_id FROM history) THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM winners
