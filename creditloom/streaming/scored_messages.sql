-- Each readable message scored by every saved version.
WITH applicants AS (FROM ${decoded_messages} WHERE reason IS NULL)
FROM ${scored_by_each_version}
