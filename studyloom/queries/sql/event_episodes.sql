-- uses: dated_adae
WITH reports AS (
    SELECT *, greatest(aestdt, aeendt) AS last_day
    FROM dated_adae
    WHERE usubjid IS NOT NULL AND aeterm IS NOT NULL AND aestdt IS NOT NULL
),
starts AS (
    SELECT DISTINCT usubjid, aeterm, aestdt AS start_date
    FROM reports AS r
    WHERE NOT EXISTS (
        SELECT 1
        FROM reports AS o
        WHERE o.usubjid = r.usubjid
          AND o.aeterm = r.aeterm
          AND r.aestdt - 1 BETWEEN o.aestdt AND o.last_day
    )
)
SELECT r.usubjid,
       r.aeterm,
       row_number() OVER (PARTITION BY r.usubjid, r.aeterm ORDER BY start_date)::INTEGER
           AS episode_no,
       start_date,
       max(last_day) AS end_date,
       count(*) AS n_records,
       max(aesev) FILTER (aesev IN ('MILD', 'MODERATE', 'SEVERE')) AS worst_severity
FROM reports AS r
ASOF JOIN starts AS s ON r.usubjid = s.usubjid AND r.aeterm = s.aeterm AND r.aestdt >= s.start_date
GROUP BY r.usubjid, r.aeterm, start_date
