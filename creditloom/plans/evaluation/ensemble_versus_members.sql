WITH stacked AS (
    SELECT
        defaulted, ensemble_prediction,
        unnest(['lr', 'rf', 'gbt', 'ensemble']) AS subject,
        unnest([lr_prob, rf_prob, gbt_prob, ensemble_prob]) AS score
    FROM ${latest_member_scores}
    WHERE defaulted IN (0, 1)
), outcomes AS (
    SELECT *, score > 0.5 OR (score = 0.5 AND subject = 'ensemble') AS predicted FROM stacked
)
SELECT
    model_name, coalesce(row_count, 0) AS loan_count, accuracy,
    (SELECT avg((predicted = (ensemble_prediction = 1))::INTEGER)
     FROM outcomes WHERE outcomes.subject = model_name) AS agreement,
    roc_auc
FROM unnest(['lr', 'rf', 'gbt', 'ensemble']) AS models (model_name)
    LEFT JOIN ${model_quality} ON subject = model_name
