WITH placed AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1 AS higher,
        count(*) OVER (PARTITION BY model_name) AS all_rows,
        nullif(sum(defaulted) OVER (PARTITION BY model_name), 0) AS all_defaults
    FROM ${valid_scores}
    WHERE defaulted IN (0, 1)
), deciles AS (
    SELECT
        model_name, (1 + 10 * higher // all_rows)::INTEGER AS decile, all_rows, all_defaults,
        count(*) AS row_count, count(*) FILTER (defaulted = 1) AS default_count,
        min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
    FROM placed
    GROUP BY ALL
)
SELECT
    * EXCLUDE (all_rows, all_defaults),
    default_count / row_count AS default_rate,
    default_rate / (all_defaults / all_rows) AS lift,
    sum(default_count) OVER (PARTITION BY model_name ORDER BY decile) / all_defaults
        AS captured_share
FROM deciles
