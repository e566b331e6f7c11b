-- uses: population, teaes
WITH counts AS (
    SELECT studyid, p.actarm, aeterm, count(DISTINCT usubjid) AS n_subjects, denom
    FROM (SELECT *, count(*) OVER (PARTITION BY studyid, actarm) AS denom FROM population) AS p
    JOIN teaes USING (usubjid)
    GROUP BY ALL
)
SELECT studyid,
       actarm,
       row_number() OVER (
           PARTITION BY studyid, actarm ORDER BY n_subjects DESC, aeterm NULLS LAST
       )::INTEGER AS term_rank,
       aeterm,
       n_subjects,
       denom,
       n_subjects / denom AS proportion
FROM counts
QUALIFY term_rank <= 10
