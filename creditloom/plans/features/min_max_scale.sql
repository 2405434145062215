WITH chosen AS (FROM loans)
SELECT
    record_id, scaled_features[1] AS age_scaled, scaled_features[2] AS income_scaled,
    scaled_features[3] AS loan_amount_scaled, scaled_features[4] AS credit_score_scaled,
    scaled_features[5] AS months_employed_scaled
FROM ${min_max_scaled}
