-- uses: population, population_teaes
WITH levels (actarm, level, aesoc, aeterm, usubjid) AS (
    SELECT actarm, 'term', aesoc, aeterm, usubjid FROM population_teaes
    UNION ALL SELECT actarm, 'class', aesoc, NULL, usubjid FROM population_teaes
    UNION ALL SELECT actarm, 'any', NULL, NULL, usubjid FROM population_teaes
)
SELECT actarm, level, aesoc, aeterm,
       count(DISTINCT usubjid) AS n_subjects,
       count(*) AS n_events,
       denom,
       n_subjects / denom AS proportion
FROM levels
JOIN (SELECT actarm, count(*) AS denom FROM population GROUP BY actarm) USING (actarm)
GROUP BY actarm, level, aesoc, aeterm, denom
