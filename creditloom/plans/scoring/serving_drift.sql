WITH chosen AS (FROM loans), trained AS (
    SELECT column_no, avg(x) AS train_mean, stddev_samp(x) AS train_stddev
    FROM ${numbers_by_column}
    GROUP BY column_no
), daily AS (
    SELECT
        event_day, column_no,
        count(*) AS message_count, avg(x) AS day_mean, stddev_samp(x) AS day_stddev
    FROM (
        SELECT
            make_timestamp(epoch_us(produced_at))::DATE AS event_day,
            generate_subscripts(numbers, 1) AS column_no, unnest(numbers) AS x
        FROM ${decoded_messages}
        WHERE reason IS NULL
    )
    GROUP BY event_day, column_no
)
SELECT
    event_day, column_name, message_count, day_mean, day_stddev, train_mean, train_stddev,
    (day_mean - train_mean) / nullif(train_stddev, 0) AS mean_shift
FROM daily JOIN ${form_limits} USING (column_no) LEFT JOIN trained USING (column_no)
