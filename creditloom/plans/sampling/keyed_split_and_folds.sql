WITH drawn AS (
    SELECT
        record_id, loan_id,
        ('0x' || md5('42:' || loan_id)[:8])::BIGINT / 4294967296 AS split_draw,
        ('0x' || md5('42:fold:' || loan_id)[:8])::BIGINT / 4294967296 AS fold_draw
    FROM loans
)
SELECT
    record_id, loan_id,
    CASE WHEN split_draw < 0.8 THEN 'train' WHEN split_draw >= 0.8 THEN 'test' END AS split,
    CASE WHEN split_draw < 0.8 THEN floor(5 * fold_draw)::INTEGER END AS fold_no
FROM drawn
