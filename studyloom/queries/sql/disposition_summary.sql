-- uses: disposition
WITH exits AS (
    SELECT DISTINCT ON (usubjid) usubjid, dsdecod
    FROM disposition
    WHERE dscat = 'DISPOSITION EVENT' AND dsdecod <> 'RANDOMIZED'
    ORDER BY dsstdtc DESC NULLS LAST, dsseq DESC
)
SELECT studyid,
       arm,
       coalesce(dsdecod, 'NO EXIT RECORDED') AS outcome,
       count(*) AS n_subjects,
       denom,
       n_subjects / denom AS proportion
FROM (SELECT *, count(*) OVER (PARTITION BY studyid, arm) AS denom FROM dm)
LEFT JOIN exits USING (usubjid)
GROUP BY studyid, arm, outcome, denom
