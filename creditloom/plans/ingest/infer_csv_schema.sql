WITH cells AS (
    SELECT
        file_name, line_no, len(fields) AS width,
        generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS cell
    FROM ${split_lines}
    WHERE is_current
), headers AS (
    SELECT file_name, width, column_no, nullif(cell, '') AS column_name FROM cells WHERE line_no = 1
)
SELECT
    file_name, column_no, column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL)
            FILTER (cell <> '') THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                      AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false))
            FILTER (cell <> '') THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (cell <> '') AS value_count,
    count(*) FILTER (cell = '') AS null_count
FROM headers LEFT JOIN (FROM cells WHERE line_no > 1) USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
