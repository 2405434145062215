SELECT topic_partition, topic_offset, loan_id, p_default, prediction, verdict
FROM ${scored_messages}
WHERE is_newest
