-- uses: dated_ex, dated_vs, dated_adae
WITH records (table_name, usubjid, start_text, start_day, end_text, end_day) AS (
    SELECT 'ex', usubjid, exstdtc, exstdt, exendtc, exendt FROM dated_ex
    UNION ALL SELECT 'vs', usubjid, vsdtc, vsdt, NULL, NULL FROM dated_vs
    UNION ALL SELECT 'adae', usubjid, aestdtc, aestdt, aeendtc, aeendt FROM dated_adae
)
SELECT table_name,
       CASE
           WHEN records.usubjid IS NULL THEN 'missing_subject'
           WHEN dm.usubjid IS NULL THEN 'unknown_subject'
           WHEN length(start_text) >= 10 AND start_day IS NULL THEN 'unreadable_date'
           WHEN length(end_text) >= 10 AND end_day IS NULL THEN 'unreadable_date'
           WHEN end_day < start_day THEN 'ends_before_start'
           ELSE 'ok'
       END AS status,
       count(*) AS n_rows,
       count(DISTINCT records.usubjid) AS n_subjects
FROM records
LEFT JOIN dm ON dm.usubjid = records.usubjid
GROUP BY 1, 2
