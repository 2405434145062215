SELECT
    to_timestamp(floor(epoch(produced_at) / 3600) * 3600) AS hour_start,
    count(reason) AS unreadable_count,
    count(*) FILTER (prediction = 1) AS default_count,
    count(*) FILTER (prediction = 0) AS repaid_count,
    avg(p_default) AS mean_p_default
FROM ${decoded_messages}
    LEFT JOIN ${stream_score_applications} USING (topic_partition, topic_offset)
GROUP BY hour_start
