-- uses: teaes
SELECT a.aeterm AS term_a, b.aeterm AS term_b, count(DISTINCT usubjid) AS n_subjects
FROM teaes AS a
JOIN teaes AS b USING (usubjid)
WHERE a.aeterm < b.aeterm AND abs(a.aestdt - b.aestdt) <= 7
GROUP BY a.aeterm, b.aeterm
