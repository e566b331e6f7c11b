-- uses: teaes
WITH taken AS (
    SELECT usubjid, aeterm, aestdt,
           count(DISTINCT usubjid) OVER (PARTITION BY aeterm) AS with_term,
           count(DISTINCT usubjid) OVER () AS everyone
    FROM teaes
    WHERE aeterm IS NOT NULL AND aestdt IS NOT NULL
)
SELECT a.aeterm AS term_a, b.aeterm AS term_b, a.with_term AS n_a, b.with_term AS n_b,
       count(DISTINCT usubjid) AS n_both,
       count(DISTINCT usubjid) FILTER (abs(a.aestdt - b.aestdt) <= 7) AS n_within_week,
       n_both * a.everyone / (a.with_term * b.with_term) AS lift
FROM taken AS a
JOIN taken AS b USING (usubjid)
WHERE a.aeterm < b.aeterm
GROUP BY a.aeterm, b.aeterm, a.with_term, b.with_term, a.everyone
