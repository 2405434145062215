SELECT
    topic_partition, topic_offset, reason, bad_fields,
    coalesce(octet_length(payload), 0)::INTEGER AS payload_bytes
FROM ${decoded_messages}
WHERE reason IS NOT NULL
