WITH outcomes AS (
    SELECT *, model_name AS subject
    FROM ${valid_scores}
    WHERE defaulted IN (0, 1) AND loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, model_name ORDER BY score_id DESC) = 1
)
SELECT
    subject AS model_name, row_count AS loan_count, roc_auc, accuracy, weighted_f1,
    greatest(positives, negatives) / row_count AS majority_accuracy,
    true_pos + false_pos IN (0, row_count) AS one_class_only,
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, subject))::INTEGER AS auc_rank
FROM ${model_quality}
