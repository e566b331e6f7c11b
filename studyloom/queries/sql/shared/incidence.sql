-- Subjects per organ class, term and stated arm or all arms, with the percentage in tenths.
-- uses: teaes, population
WITH counts AS (
    SELECT aesoc, aeterm, actarm, false AS is_total, count(DISTINCT usubjid) AS n_subjects
    FROM teaes
    GROUP BY aesoc, aeterm, actarm
    UNION ALL
    SELECT aesoc, aeterm, NULL, true, count(DISTINCT usubjid) FROM teaes GROUP BY aesoc, aeterm
),
sized AS (
    SELECT *,
           (
               SELECT nullif(count(*), 0) FROM population AS p WHERE is_total OR p.actarm = c.actarm
           ) AS denom
    FROM counts AS c
),
divided AS (
    SELECT *, 1000 * n_subjects // denom AS whole, 1000 * n_subjects % denom AS rest FROM sized
)
SELECT * EXCLUDE (whole, rest),
       whole + (2 * rest > denom OR (2 * rest = denom AND whole % 2 = 1))::INTEGER AS tenths
FROM divided
