SELECT
    topic_partition,
    count(prediction) AS scored_rows,
    count(reason) AS quarantined_rows,
    count(*) FILTER (prediction = 1) AS predicted_defaults,
    min(topic_offset) AS first_offset,
    max(topic_offset) AS last_offset
FROM ${decoded_messages}
    LEFT JOIN ${stream_score_applications} USING (topic_partition, topic_offset)
GROUP BY topic_partition
