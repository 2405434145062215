-- Each record of the relation `chosen` scored by every saved version.
WITH applicants AS (
    SELECT record_id, list(x ORDER BY column_no) AS numbers
    FROM ${numbers_by_column}
    GROUP BY record_id
)
FROM ${scored_by_each_version} JOIN chosen USING (record_id)
