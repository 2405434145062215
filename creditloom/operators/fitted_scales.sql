-- Per numeric of the relation `chosen`: its mean, and its sample deviation after filling with it.
-- A constant column has no deviation, even if rounding makes its mean differ from its value.
SELECT
    column_no,
    any_value(mean) AS mean,
    CASE WHEN min(x) < max(x) THEN stddev_samp(coalesce(x, mean)) END AS deviation
FROM (SELECT *, avg(x) OVER (PARTITION BY column_no) AS mean FROM ${numbers_by_column})
GROUP BY column_no
