-- uses: valid_doses
WITH days AS (
    SELECT usubjid, exstdt + elapsed::INTEGER AS day, max(exdose) AS dose
    FROM (SELECT *, unnest(generate_series(0, exendt - exstdt)) AS elapsed FROM valid_doses)
    WHERE usubjid IS NOT NULL
    GROUP BY 1, 2
)
SELECT usubjid,
       min(day) AS first_date,
       max(day) AS last_date,
       count(*) AS days_dosed,
       count(*) FILTER (day - previous > 1) AS n_interruptions,
       sum(dose) AS total_dose,
       sum(dose) / count(*) AS mean_daily_dose
FROM (SELECT *, lag(day) OVER (PARTITION BY usubjid ORDER BY day) AS previous FROM days)
GROUP BY usubjid
