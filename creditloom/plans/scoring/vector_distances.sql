WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS a
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), pairs AS (
    SELECT *, first_value(a) OVER (ORDER BY vec_id) AS b FROM usable QUALIFY len(a) = len(b)
)
SELECT vec_id, cosine, euclidean, manhattan, minkowski
FROM embeddings LEFT JOIN ${distances} USING (vec_id)
