-- uses: population, population_teaes
WITH exposure AS (
    SELECT actarm, sum(rfxendt - rfxstdt + 1) / 365.25 AS subject_years
    FROM population
    WHERE rfxstdt <= rfxendt
    GROUP BY actarm
)
SELECT actarm, aesoc, aeterm,
       count(*) AS n_events,
       count(DISTINCT usubjid) AS n_subjects,
       subject_years,
       100 * n_events / subject_years AS events_per_100_years
FROM population_teaes
JOIN exposure USING (actarm)
WHERE rfxstdt <= rfxendt
GROUP BY actarm, aesoc, aeterm, subject_years
