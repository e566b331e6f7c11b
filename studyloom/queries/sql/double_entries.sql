-- uses: dated_ex
WITH entries (table_name, row_ids) AS (
    SELECT 'ds_raw', list(row_id)
    FROM ds_raw
    GROUP BY study, patnum, form, instance, it_dsterm, it_dsdecod, othersp, dsdtcol, it_dsstdat
    UNION ALL
    SELECT 'ex', list(row_id) FROM dated_ex GROUP BY usubjid, extrt, exdose, exstdtc, exendtc
    UNION ALL
    SELECT 'adae', list(row_id)
    FROM adae
    GROUP BY usubjid, actarm, aesoc, aeterm, aesev, aeser, trtemfl, aestdtc, aeendtc
)
SELECT table_name,
       unnest(list_sort(row_ids)[2:]) AS row_id,
       list_min(row_ids) AS first_row_id,
       len(row_ids) AS n_entries
FROM entries
