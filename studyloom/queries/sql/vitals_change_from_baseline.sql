-- uses: dated_vs, population
WITH readings AS (
    SELECT *
    FROM dated_vs
    JOIN population USING (usubjid)
    WHERE vstestcd IS NOT NULL AND isfinite(vsstresn)
),
baselines AS (
    SELECT usubjid, vstestcd, avg(vsstresn) AS baseline
    FROM readings
    WHERE vsdt <= rfxstdt
    GROUP BY usubjid, vstestcd, vsdt
    QUALIFY vsdt = max(vsdt) OVER (PARTITION BY usubjid, vstestcd)
),
visits AS (
    SELECT usubjid, actarm, vstestcd, visit, avg(vsstresn) AS value
    FROM readings
    WHERE vsdt > rfxstdt
    GROUP BY ALL
)
SELECT actarm, vstestcd, visit,
       count(*) AS n_subjects,
       avg(baseline) AS mean_baseline,
       avg(value) AS mean_value,
       if(abs(avg(value - baseline)) < 1e-9, 0, avg(value - baseline)) AS mean_change,
       if(stddev_samp(value - baseline) < 1e-9, 0, stddev_samp(value - baseline)) AS sd_change
FROM visits
JOIN baselines USING (usubjid, vstestcd)
GROUP BY actarm, vstestcd, visit
