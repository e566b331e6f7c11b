-- The disposition table, with each form's row_id.
-- uses: standard_forms, dated_dm
SELECT row_id,
       study AS studyid,
       'DS' AS domain,
       usubjid,
       row_number() OVER (PARTITION BY usubjid ORDER BY row_id)::INTEGER AS dsseq,
       dsterm,
       dsdecod,
       CASE WHEN form = 'DISC1' THEN 'DISPOSITION EVENT' END AS dscat,
       CASE
           WHEN instance = 'Baseline' THEN 1
           WHEN regexp_full_match(instance, 'Week (4|8|12|16|20|24|26)')
               THEN try_cast(instance[6:] AS DOUBLE)
       END AS visitnum,
       instance AS visit,
       dsdtc,
       dsstdtc,
       (dsstdtc::DATE - rfstdt + 1)::DOUBLE AS dsstdy
FROM standard_forms
LEFT JOIN dated_dm USING (usubjid)
WHERE dsterm IS NOT NULL OR dsdecod IS NOT NULL
