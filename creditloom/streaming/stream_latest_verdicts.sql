SELECT
    loan_id, count(*) OVER (PARTITION BY loan_id) AS message_count, produced_at,
    p_default, prediction, verdict
FROM ${scored_messages}
WHERE is_newest
QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY produced_at DESC, topic_partition DESC, topic_offset DESC) = 1
