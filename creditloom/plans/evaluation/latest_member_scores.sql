-- The last valid score of each ensemble member, side by side, for loans that have all three.
WITH latest AS (
    FROM ${valid_scores}
    QUALIFY row_number() OVER (PARTITION BY loan_id, model_name ORDER BY score_id DESC) = 1
)
SELECT
    loan_id, lr.defaulted, lr.score AS lr_prob, rf.score AS rf_prob, gbt.score AS gbt_prob,
    (lr.score + rf.score + gbt.score) / 3 AS ensemble_prob,
    (ensemble_prob >= 0.5)::INTEGER AS ensemble_prediction,
    greatest(lr.scored_at, rf.scored_at, gbt.scored_at) AS decided_at
FROM (FROM latest WHERE model_name = 'lr') AS lr
    JOIN (FROM latest WHERE model_name = 'rf') AS rf USING (loan_id)
    JOIN (FROM latest WHERE model_name = 'gbt') AS gbt USING (loan_id)
