-- uses: population, teaes
WITH subjects AS (
    SELECT studyid, siteid, usubjid IN (SELECT usubjid FROM teaes) AS reports FROM population
),
sites AS (
    SELECT studyid, siteid, count(*) AS n_subjects, count(*) FILTER (reports) AS n_reporting
    FROM subjects
    GROUP BY ALL
),
rated AS (
    SELECT *, sum(n_reporting) OVER study / sum(n_subjects) OVER study AS study_rate
    FROM sites
    WINDOW study AS (PARTITION BY studyid)
)
SELECT *,
       (n_reporting / n_subjects - study_rate)
           / nullif(sqrt(study_rate * (1 - study_rate) / n_subjects), 0) AS z_score,
       coalesce(z_score < -3, false) AS is_low
FROM rated
