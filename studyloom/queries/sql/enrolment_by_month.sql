-- uses: dated_dm
WITH stays AS (
    SELECT studyid,
           date_trunc('month', rfstdt) AS entered,
           CASE WHEN rfendt >= rfstdt THEN date_trunc('month', rfendt) END AS departed
    FROM dated_dm
    WHERE rfstdt IS NOT NULL
),
months AS (
    SELECT studyid,
           unnest(generate_series(min(entered), max(greatest(entered, departed)), INTERVAL 1 MONTH))
               AS month
    FROM stays
    GROUP BY studyid
)
SELECT months.studyid,
       month::DATE AS month_start,
       count(*) FILTER (entered = month) AS n_entered,
       count(*) FILTER (departed = month) AS n_left,
       count(*) FILTER (entered <= month) AS total_entered,
       total_entered - count(*) FILTER (departed <= month) AS n_on_study
FROM months
JOIN stays ON stays.studyid IS NOT DISTINCT FROM months.studyid
GROUP BY months.studyid, month
