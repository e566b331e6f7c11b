-- uses: standard_forms
SELECT row_id, 'dropped' AS finding, usubjid
FROM standard_forms
WHERE dsterm IS NULL AND dsdecod IS NULL
UNION ALL
SELECT row_id, 'missing_subject', usubjid FROM standard_forms WHERE usubjid IS NULL
UNION ALL
SELECT row_id, 'unknown_subject', usubjid
FROM standard_forms
ANTI JOIN dm USING (usubjid)
WHERE usubjid IS NOT NULL
UNION ALL
SELECT row_id, 'unknown_reason', usubjid
FROM standard_forms
WHERE it_dsdecod NOT IN ('', 'NA') AND dsdecod IS NULL
UNION ALL
SELECT row_id, 'unreadable_collection_date', usubjid
FROM standard_forms
WHERE dsdtcol NOT IN ('', 'NA') AND dsdtc IS NULL
UNION ALL
SELECT row_id, 'unreadable_event_date', usubjid
FROM standard_forms
WHERE it_dsstdat NOT IN ('', 'NA') AND dsstdtc IS NULL
