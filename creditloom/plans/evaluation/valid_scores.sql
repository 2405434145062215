-- The logged predictions whose probability of default lies between 0 and 1.
SELECT *, probability[2] AS score, score > 0.5 AS predicted
FROM model_scores
WHERE score BETWEEN 0 AND 1
