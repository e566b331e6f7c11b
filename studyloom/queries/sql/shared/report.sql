-- The safety report, with one column for each planned arm.
-- uses: incidence
WITH cells AS (
    SELECT *,
           n_subjects || ' (' || (tenths // 10)
               || CASE WHEN tenths % 10 = 0 THEN '' ELSE '.' || (tenths % 10) END || '%)' AS cell
    FROM incidence
)
SELECT aesoc,
       aeterm,
       coalesce(list(cell) FILTER (actarm = 'High Dose'), ['0 (0.0%)'])[1] AS high_dose,
       coalesce(list(cell) FILTER (actarm = 'Low Dose'), ['0 (0.0%)'])[1] AS low_dose,
       coalesce(list(cell) FILTER (actarm = 'Placebo'), ['0 (0.0%)'])[1] AS placebo,
       max(cell) FILTER (is_total) AS total,
       row_number() OVER (ORDER BY max(n_subjects) DESC, aesoc NULLS LAST, aeterm NULLS LAST)
           AS row_no
FROM cells
GROUP BY aesoc, aeterm
