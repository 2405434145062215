WITH outcomes AS (SELECT *, model_name AS subject FROM ${valid_scores} WHERE defaulted IN (0, 1))
SELECT
    subject AS model_name, true_pos, false_pos, false_neg, true_neg, accuracy,
    weighted_precision, weighted_recall, weighted_f1, default_precision, default_recall
FROM ${model_quality}
