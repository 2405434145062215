SELECT
    model_name, threshold_pct,
    count(*) FILTER (score > threshold_pct / 100 AND defaulted = 1) AS true_pos,
    count(*) FILTER (score > threshold_pct / 100 AND defaulted = 0) AS false_pos,
    count(*) FILTER (score <= threshold_pct / 100 AND defaulted = 1) AS false_neg,
    count(*) FILTER (score <= threshold_pct / 100 AND defaulted = 0) AS true_neg,
    true_pos / nullif(true_pos + false_neg, 0) AS true_pos_rate,
    false_pos / nullif(false_pos + true_neg, 0) AS false_pos_rate,
    true_pos / nullif(true_pos + false_pos, 0) AS default_precision
FROM (
    SELECT model_name, score, defaulted, unnest(range(101))::INTEGER AS threshold_pct
    FROM ${valid_scores}
    WHERE defaulted IN (0, 1)
)
GROUP BY model_name, threshold_pct
