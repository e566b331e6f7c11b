-- uses: wordings
WITH deciding AS (
    SELECT DISTINCT ON (wording) * FROM wordings ORDER BY tier_no, entry_no
)
SELECT row_id, it_dsdecod, found.term_value AS dsdecod, found.tier, found.entry_no,
       legacy.term_value AS legacy_dsdecod
FROM ds_raw
LEFT JOIN deciding AS found ON found.wording = it_dsdecod
LEFT JOIN deciding AS legacy ON legacy.wording IS NOT DISTINCT FROM it_dsdecod
