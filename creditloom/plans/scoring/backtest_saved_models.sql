WITH chosen AS (FROM ${complete_loans} WHERE defaulted IN (0, 1)), outcomes AS (
    SELECT
        model_id AS subject, p_default AS score, prediction = 1 AS predicted, defaulted,
        prediction <> arg_max(prediction, model_id) OVER (PARTITION BY record_id) AS is_changed
    FROM ${scored_records}
)
SELECT
    model_id,
    coalesce(row_count, 0) AS row_count,
    coalesce(true_pos + false_pos, 0) AS predicted_defaults,
    (SELECT count(*) FROM outcomes WHERE outcomes.subject = model_id AND is_changed)
        AS changed_predictions,
    accuracy, roc_auc
FROM saved_models LEFT JOIN ${model_quality} ON subject = model_id
