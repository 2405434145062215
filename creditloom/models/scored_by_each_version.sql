-- Each row of the relation `applicants` scored from its list `numbers` by every saved version.
SELECT
    *,
    (p_default > 0.5)::INTEGER AS prediction,
    CASE WHEN p_default > 0.5 THEN 'did not repay'
         WHEN p_default <= 0.5 THEN 'repaid' END AS verdict
FROM (
    SELECT
        * EXCLUDE (card), card.model_id, card.saved_at,
        card.model_id = (SELECT max(model_id) FROM saved_models) AS is_newest,
        CASE WHEN list_count(numbers) = 9 THEN 1 / (1 + exp(-(card.intercept + list_sum([
            CASE WHEN card.stddevs[i] = 0 THEN 0
                 ELSE card.coefficients[i] * (numbers[i] - card.means[i]) / card.stddevs[i] END
            FOR i IN range(1, 10)
        ])))) END AS p_default
    FROM (SELECT *, unnest((SELECT list(saved_models) FROM saved_models)) AS card FROM applicants)
)
