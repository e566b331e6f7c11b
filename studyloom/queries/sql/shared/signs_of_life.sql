-- Every dated record that shows a subject to be alive.
-- uses: dated_vs, dated_adae, standard_forms, valid_doses
SELECT usubjid, vsdt AS seen_on, 'VS' AS source, received_at
FROM dated_vs
WHERE vsstresn IS NOT NULL OR vsstresc IS NOT NULL
UNION ALL
SELECT usubjid, aestdt, 'AE', received_at FROM dated_adae
UNION ALL
SELECT usubjid, dsstdtc::DATE, 'DS', received_at
FROM standard_forms
WHERE dsterm IS NOT NULL OR dsdecod IS NOT NULL
UNION ALL
SELECT usubjid, exendt, 'EX', received_at FROM valid_doses
