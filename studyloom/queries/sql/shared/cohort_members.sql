-- The subjects that each possible filter selects, with their first matching record.
SELECT target_column, filter_value, usubjid, min(row_id) AS first_row_id
FROM (
    SELECT usubjid,
           row_id,
           unnest(['AESEV', 'AESOC', 'AETERM']) AS target_column,
           unnest([upper(aesev), upper(aesoc), upper(aeterm)]) AS filter_value
    FROM adae
)
WHERE usubjid IS NOT NULL
GROUP BY ALL
