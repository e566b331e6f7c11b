-- uses: dated_adae, dated_vs
SELECT row_id, vstestcd, usubjid,
       count(*) AS n_readings,
       min(vsstresn) AS min_value,
       avg(vsstresn) AS mean_value,
       max(vsstresn) AS max_value,
       max(vsdt) AS last_date
FROM dated_adae
JOIN dated_vs USING (usubjid)
WHERE aeser = 'Y'
  AND vstestcd IS NOT NULL
  AND isfinite(vsstresn)
  AND vsdt BETWEEN aestdt - 28 AND aestdt
GROUP BY ALL
