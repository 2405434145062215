-- Pearson's correlation between all places of the complete `numbers` lists of relation `vectors`.
SELECT
    a, b, count(*) AS row_count,
    CASE WHEN min(numbers[a]) < max(numbers[a]) AND min(numbers[b]) < max(numbers[b])
         THEN corr(numbers[a], numbers[b]) END AS correlation
FROM (
    SELECT *, generate_subscripts(numbers, 1) AS b
    FROM (
        SELECT numbers, generate_subscripts(numbers, 1) AS a
        FROM vectors
        WHERE len([x FOR x IN numbers IF isfinite(x)]) = len(numbers)
    )
)
GROUP BY a, b
