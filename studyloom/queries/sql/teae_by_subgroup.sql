-- uses: population, teaes
WITH members AS (
    SELECT usubjid,
           actarm,
           unnest(['age', 'sex', 'race', 'country']) AS factor,
           unnest([
               ['<18', '18 - 50', '>50'][1 + (age >= 18)::INTEGER + (age > 50)::INTEGER],
               sex, race, country
           ]) AS subgroup
    FROM population
)
SELECT factor, subgroup, m.actarm, aesoc,
       count(DISTINCT usubjid) AS n_subjects,
       denom,
       n_subjects / denom AS proportion
FROM (SELECT *, count(*) OVER (PARTITION BY factor, subgroup, actarm) AS denom FROM members) AS m
JOIN teaes USING (usubjid)
GROUP BY factor, subgroup, m.actarm, aesoc, denom
