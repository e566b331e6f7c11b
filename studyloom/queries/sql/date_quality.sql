-- uses: dated_ex, dated_vs, dated_adae
WITH dates (usubjid, column_name, dtc, day) AS (
    SELECT usubjid, 'exstdtc', exstdtc, exstdt FROM dated_ex
    UNION ALL SELECT usubjid, 'exendtc', exendtc, exendt FROM dated_ex
    UNION ALL SELECT usubjid, 'vsdtc', vsdtc, vsdt FROM dated_vs
    UNION ALL SELECT usubjid, 'aestdtc', aestdtc, aestdt FROM dated_adae
    UNION ALL SELECT usubjid, 'aeendtc', aeendtc, aeendt FROM dated_adae
)
SELECT studyid,
       column_name,
       CASE
           WHEN dtc IS NULL OR dtc IN ('', 'NA') THEN 'missing'
           WHEN length(dtc) < 10 THEN 'short'
           WHEN day IS NULL THEN 'unreadable'
           WHEN length(dtc) <= 11 THEN 'date_only'
           WHEN regexp_full_match(dtc[12:19], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'datetime'
           ELSE 'unusable_time'
       END AS kind,
       count(*) AS n
FROM dates
LEFT JOIN dm USING (usubjid)
GROUP BY ALL
