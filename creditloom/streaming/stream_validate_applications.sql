SELECT
    topic_partition, topic_offset, loan_id,
    coalesce(list(column_name ORDER BY column_no) FILTER (x NOT BETWEEN low AND high), [])
        AS violations,
    CASE WHEN len(violations) = 0 THEN 'accepted' ELSE 'review' END AS route
FROM (
    SELECT *, generate_subscripts(numbers, 1) AS column_no, unnest(numbers) AS x
    FROM ${decoded_messages}
    WHERE reason IS NULL
) JOIN ${form_limits} USING (column_no)
GROUP BY topic_partition, topic_offset, loan_id
