-- Every message once, with its loan id and nine numerics or the reason why it is unreadable.
WITH texts AS (
    SELECT *, TRY(decode(payload)) AS body FROM (SELECT DISTINCT * FROM application_messages)
), objects AS (
    -- DuckDB also accepts NaN, infinities and trailing commas, so look for them outside of strings.
    SELECT
        *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ) THEN body END AS object
    FROM texts
), members AS (
    -- Of a repeated name the last counts.
    SELECT
        *,
        ['LoanID', 'Age', 'Income', 'LoanAmount', 'CreditScore', 'MonthsEmployed',
         'NumCreditLines', 'InterestRate', 'LoanTerm', 'DTIRatio'] AS wanted,
        list_reverse(json_keys(object)) AS member_names,
        list_reverse(json_extract(object, '$.*')) AS member_values
    FROM objects
), picked AS (
    SELECT *, [member_values[list_position(member_names, name)] FOR name IN wanted] AS found
    FROM members
), typed AS (
    SELECT
        *,
        CASE WHEN json_type(found[1]) = 'VARCHAR' THEN found[1] ->> '$' END AS loan_id,
        [CASE WHEN regexp_matches(v::VARCHAR, '^[-0-9]')
                   AND isfinite(TRY_CAST(v::VARCHAR AS DOUBLE))
              THEN TRY_CAST(v::VARCHAR AS DOUBLE) END
         FOR v IN found[2:]] AS numbers
    FROM picked
)
SELECT
    topic_partition, topic_offset, produced_at, payload, loan_id, numbers,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN loan_id IS NULL OR list_count(numbers) < 9 THEN 'bad_field'
    END AS reason,
    [wanted[i] FOR i IN range(1, 11)
     IF object IS NOT NULL AND CASE i WHEN 1 THEN loan_id IS NULL ELSE numbers[i - 1] IS NULL END
    ] AS bad_fields
FROM typed
