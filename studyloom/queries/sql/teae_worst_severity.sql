-- uses: teaes
WITH worst AS (
    SELECT actarm, aesoc, aeterm, usubjid,
           max(list_position(['MILD', 'MODERATE', 'SEVERE'], aesev)) AS grade
    FROM teaes
    GROUP BY ALL
)
SELECT actarm, aesoc, aeterm,
       count(*) FILTER (grade = 1) AS n_mild,
       count(*) FILTER (grade = 2) AS n_moderate,
       count(*) FILTER (grade = 3) AS n_severe,
       count(*) FILTER (grade IS NULL) AS n_unknown,
       count(*) AS n_subjects
FROM worst
GROUP BY ALL
