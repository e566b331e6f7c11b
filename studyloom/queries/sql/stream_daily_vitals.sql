-- uses: dated_vs
SELECT usubjid, vstestcd, vsdt AS reading_date,
       count(*) AS n_readings,
       min(vsstresn) AS min_value,
       avg(vsstresn) AS mean_value,
       max(vsstresn) AS max_value
FROM (SELECT DISTINCT usubjid, vstestcd, vsdtc, vsdt, vsstresn FROM dated_vs)
WHERE usubjid IS NOT NULL AND vstestcd IS NOT NULL AND vsdt IS NOT NULL AND isfinite(vsstresn)
GROUP BY ALL
