WITH purposes AS (
    SELECT loan_id, loan_purpose
    FROM loans
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY record_id) = 1
), outcomes AS (
    SELECT *, {'model_name': model_name, 'segment': coalesce(loan_purpose, 'Unknown')} AS subject
    FROM ${valid_scores} LEFT JOIN purposes USING (loan_id)
    WHERE defaulted IN (0, 1)
)
SELECT
    subject.model_name, subject.segment, row_count, positives / row_count AS default_rate,
    mean_score, accuracy, roc_auc
FROM ${model_quality}
