-- uses: dated_dm
SELECT ['study_arm', 'study', 'arm', 'all'][grouping(studyid, arm) + 1] AS level,
       studyid,
       arm,
       count(*) AS n_subjects,
       count(*) FILTER (sex = 'F') AS n_female,
       count(*) FILTER (age < 18) AS n_under_18,
       count(*) FILTER (age BETWEEN 18 AND 50) AS n_18_to_50,
       count(*) FILTER (age > 50) AS n_over_50,
       avg(age) AS mean_age,
       stddev_samp(age) AS sd_age,
       median(age) AS median_age
FROM dated_dm
WHERE arm <> '' AND armcd <> 'Scrnfail'
GROUP BY CUBE (studyid, arm)
HAVING count(*) > 0
