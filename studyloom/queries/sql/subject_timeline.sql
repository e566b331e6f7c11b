-- uses: dated_dm, dated_ex, dated_vs, dated_adae, disposition
WITH records AS (
    SELECT usubjid, vsdt AS record_date, true AS is_vital FROM dated_vs
    UNION ALL BY NAME SELECT usubjid, exstdt AS record_date, exdose FROM dated_ex
    UNION ALL BY NAME SELECT usubjid, aestdt AS record_date, aeterm FROM dated_adae
    UNION ALL BY NAME SELECT usubjid, dsstdtc::DATE AS record_date, dsdecod FROM disposition
)
SELECT usubjid,
       record_date,
       row_number() OVER (PARTITION BY usubjid ORDER BY record_date)::INTEGER AS day_no,
       (record_date - rfstdt + 1)::INTEGER AS study_day,
       count(is_vital) AS n_vitals,
       max(exdose) AS dose_started,
       list_sort(list_distinct(list(aeterm))) AS event_terms,
       list_sort(list_distinct(list(dsdecod))) AS disposition_codes
FROM records
JOIN dated_dm USING (usubjid)
WHERE record_date IS NOT NULL
GROUP BY usubjid, record_date, rfstdt
