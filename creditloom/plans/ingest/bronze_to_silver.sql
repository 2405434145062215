WITH chosen AS ${silver_lines}
SELECT loan_id, defaulted, category_indexes, flatten(vectors) AS one_hot, features, scaled_features
FROM chosen JOIN ${encoded_categories} USING (record_id) JOIN ${standardized} USING (record_id)
