-- Four measures between the lists `a` and `b` of each row of the relation `pairs`.
SELECT
    *,
    list_sum([p[1] * p[2] FOR p IN list_zip(a, b)])
        / nullif(sqrt(list_sum([x * x FOR x IN a])) * sqrt(list_sum([x * x FOR x IN b])), 0)
        AS cosine,
    sqrt(list_sum([(p[1] - p[2]) ** 2 FOR p IN list_zip(a, b)])) AS euclidean,
    list_sum([abs(p[1] - p[2]) FOR p IN list_zip(a, b)]) AS manhattan,
    cbrt(list_sum([abs(p[1] - p[2]) ** 3 FOR p IN list_zip(a, b)])) AS minkowski
FROM pairs
