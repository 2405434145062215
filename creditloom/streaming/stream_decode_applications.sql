SELECT topic_partition, topic_offset, produced_at, loan_id, numbers AS features
FROM ${decoded_messages}
WHERE reason IS NULL
