WITH history AS (FROM ${complete_loans} WHERE defaulted IN (0, 1)),
scales AS (WITH chosen AS (FROM history) FROM ${fitted_scales}),
profiles AS (
    WITH chosen AS (FROM history)
    SELECT
        defaulted AS profile_class, column_no,
        round(avg(coalesce((x - mean) / deviation, 0)), 13) AS z
    FROM ${numbers_by_column} JOIN history USING (record_id) JOIN scales USING (column_no)
    GROUP BY defaulted, column_no
), pairs AS (
    WITH chosen AS ${submissions}
    SELECT
        record_id AS submission_id, profile_class,
        list(coalesce((x - mean) / deviation, 0) ORDER BY column_no) AS a,
        list(z ORDER BY column_no) AS b
    FROM ${numbers_by_column} JOIN scales USING (column_no) JOIN profiles USING (column_no)
    GROUP BY record_id, profile_class
    HAVING count(x) = 9
)
SELECT * EXCLUDE (a, b) FROM ${distances}
