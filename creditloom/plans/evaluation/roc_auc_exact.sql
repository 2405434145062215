WITH outcomes AS (SELECT *, model_name AS subject FROM ${valid_scores} WHERE defaulted IN (0, 1))
SELECT subject AS model_name, positives, negatives, roc_auc FROM ${model_quality}
