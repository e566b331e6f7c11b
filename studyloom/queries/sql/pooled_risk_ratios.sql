-- uses: population, population_teaes
WITH sizes AS (
    SELECT studyid, actarm, count(*) AS n FROM population GROUP BY ALL
),
strata AS (
    SELECT studyid, a.actarm, a.n AS n1, p.n AS n0, a.n + p.n AS t
    FROM sizes AS a
    JOIN sizes AS p USING (studyid)
    WHERE a.actarm <> 'Placebo' AND p.actarm = 'Placebo'
),
fourfold AS (
    SELECT s.studyid, s.actarm, aeterm, n1, n0, t,
           count(DISTINCT usubjid) FILTER (e.actarm = s.actarm) AS a,
           count(DISTINCT usubjid) FILTER (e.actarm = 'Placebo') AS c
    FROM strata AS s
    JOIN population_teaes AS e ON e.studyid = s.studyid AND e.actarm IN (s.actarm, 'Placebo')
    WHERE aeterm IS NOT NULL
    GROUP BY ALL
),
pooled AS (
    SELECT actarm, aeterm, sum(a)::BIGINT AS n_arm, sum(c)::BIGINT AS n_placebo,
           sum(a * n0 / t) AS r,
           nullif(sum(c * n1 / t), 0) AS s,
           sum((n1 * n0 * (a + c) - a * c * t) / (t * t)) / nullif(r * s, 0) AS v
    FROM fourfold
    GROUP BY actarm, aeterm
)
SELECT actarm, aeterm, n_arm, n_placebo,
       r / s AS risk_ratio,
       r / s / exp(1.96 * sqrt(v)) AS ci_low,
       r / s * exp(1.96 * sqrt(v)) AS ci_high
FROM pooled
