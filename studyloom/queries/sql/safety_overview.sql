-- uses: population, teaes, standard_forms
SELECT studyid,
       population.actarm,
       count(DISTINCT usubjid) AS denom,
       count(DISTINCT usubjid) FILTER (trtemfl = 'Y') AS n_any,
       count(DISTINCT usubjid) FILTER (aeser = 'Y') AS n_serious,
       count(DISTINCT usubjid) FILTER (aesev = 'SEVERE') AS n_severe,
       count(DISTINCT usubjid) FILTER (dsdecod = 'ADVERSE EVENT') AS n_left_for_event,
       count(DISTINCT usubjid) FILTER (dsdecod = 'DEATH') AS n_died
FROM population
LEFT JOIN teaes USING (usubjid)
LEFT JOIN standard_forms USING (usubjid)
GROUP BY ALL
