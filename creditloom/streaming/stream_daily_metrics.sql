WITH outcomes AS (
    SELECT
        *,
        {'model_name': model_name, 'event_day': make_timestamp(epoch_us(scored_at))::DATE}
            AS subject
    FROM ${valid_scores}
    WHERE defaulted IN (0, 1)
)
SELECT
    subject.model_name, subject.event_day, true_pos, false_pos, false_neg, true_neg,
    accuracy, weighted_f1
FROM ${model_quality}
