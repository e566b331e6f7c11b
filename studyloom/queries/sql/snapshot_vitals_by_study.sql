-- uses: dated_vs
SELECT nullif(dm.studyid, '') AS studyid,
       year(received_at)::INTEGER AS load_year,
       count(*) AS n_rows,
       count(DISTINCT usubjid) AS n_subjects,
       count(vsstresn) AS n_numeric,
       count(vsstresc) AS n_text,
       max(received_at) AS last_received
FROM dated_vs
LEFT JOIN dm USING (usubjid)
GROUP BY 1, 2
