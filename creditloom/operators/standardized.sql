-- Per record of the relation `chosen`: its nine mean-filled numerics, as they are and standardized.
SELECT
    record_id,
    list(x ORDER BY column_no) AS features,
    list(z ORDER BY column_no) AS scaled_features
FROM (
    SELECT
        *,
        CASE WHEN stddev_samp(x) OVER same_column > 1e-12
             THEN (x - avg(x) OVER same_column) / stddev_samp(x) OVER same_column ELSE 0 END AS z
    FROM (SELECT * REPLACE (coalesce(x, 0) AS x) FROM ${mean_filled})
    WINDOW same_column AS (PARTITION BY column_no)
)
GROUP BY record_id
