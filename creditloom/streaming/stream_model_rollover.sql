WITH as_of AS (
    SELECT topic_partition, topic_offset, model_id, p_default, prediction
    FROM ${scored_messages}
    WHERE saved_at <= produced_at
    QUALIFY model_id = max(model_id) OVER (PARTITION BY topic_partition, topic_offset)
)
SELECT topic_partition, topic_offset, loan_id, model_id, p_default, prediction
FROM ${decoded_messages} LEFT JOIN as_of USING (topic_partition, topic_offset)
WHERE reason IS NULL
