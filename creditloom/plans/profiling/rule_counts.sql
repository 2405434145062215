-- How the records of the relation `chosen` fare under each rule of the form.
SELECT
    column_name,
    count(*) FILTER (outcome = 'missing') AS missing_count,
    count(*) FILTER (outcome = 'below') AS below_count,
    count(*) FILTER (outcome = 'above') AS above_count,
    count(*) FILTER (outcome = 'unlisted') AS unlisted_count,
    count(*) FILTER (outcome = 'valid') AS valid_count
FROM (SELECT column_name FROM ${form_limits} UNION ALL SELECT column_name FROM ${form_choices})
    LEFT JOIN ${rule_outcomes} USING (column_name)
GROUP BY column_name
