-- uses: teaes, population
SELECT actarm, aesoc, aeterm,
       count(DISTINCT usubjid) AS n_subjects,
       denom,
       n_subjects / denom AS proportion,
       min(received_at) AS first_received
FROM teaes
LEFT JOIN (SELECT actarm, count(*) AS denom FROM population GROUP BY actarm) USING (actarm)
GROUP BY actarm, aesoc, aeterm, denom
