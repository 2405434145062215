-- Quality measures of the relation `outcomes` (subject, score, predicted, defaulted) per subject.
-- The area is the Mann-Whitney statistic over mid-ranks.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY subject ORDER BY score)
            + (count(*) OVER (PARTITION BY subject, score) - 1) / 2 AS mid_rank
    FROM outcomes
), counts AS (
    SELECT
        subject, count(*) AS row_count, avg(score) AS mean_score,
        count(*) FILTER (defaulted = 1) AS positives,
        count(*) FILTER (defaulted = 0) AS negatives,
        count(*) FILTER (predicted AND defaulted = 1) AS true_pos,
        count(*) FILTER (predicted AND defaulted = 0) AS false_pos,
        count(*) FILTER (NOT predicted AND defaulted = 1) AS false_neg,
        count(*) FILTER (NOT predicted AND defaulted = 0) AS true_neg,
        sum(mid_rank) FILTER (defaulted = 1) AS rank_sum
    FROM ranked
    GROUP BY subject
), per_class AS (
    SELECT
        *,
        coalesce(true_pos / nullif(true_pos + false_pos, 0), 0) AS default_precision,
        coalesce(true_pos / nullif(positives, 0), 0) AS default_recall,
        coalesce(true_neg / nullif(true_neg + false_neg, 0), 0) AS repaid_precision,
        coalesce(true_neg / nullif(negatives, 0), 0) AS repaid_recall
    FROM counts
)
SELECT
    *,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
    (true_pos + true_neg) / row_count AS accuracy,
    (positives * default_precision + negatives * repaid_precision) / row_count
        AS weighted_precision,
    (positives * default_recall + negatives * repaid_recall) / row_count AS weighted_recall,
    2 / row_count * (
        positives * coalesce(
            default_precision * default_recall / nullif(default_precision + default_recall, 0), 0)
        + negatives * coalesce(
            repaid_precision * repaid_recall / nullif(repaid_precision + repaid_recall, 0), 0)
    ) AS weighted_f1
FROM per_class
