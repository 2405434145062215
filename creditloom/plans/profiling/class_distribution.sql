SELECT
    defaulted, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows,
    row_count / total_rows AS class_share
FROM loans
GROUP BY defaulted
