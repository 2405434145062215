-- Per record of the relation `chosen`: its first five numerics, rescaled to run from 0 to 1.
SELECT record_id, list(scaled ORDER BY column_no) AS scaled_features
FROM (
    SELECT
        *, min(x) OVER same_column AS low, max(x) OVER same_column AS high,
        CASE WHEN x IS NULL THEN NULL WHEN low = high THEN 0.5 ELSE (x - low) / (high - low) END
            AS scaled
    FROM ${numbers_by_column}
    WHERE column_no <= 5
    WINDOW same_column AS (PARTITION BY column_no)
)
GROUP BY record_id
