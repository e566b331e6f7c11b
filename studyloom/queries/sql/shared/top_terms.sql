-- The ten terms with most subjects.
-- uses: teaes, population
SELECT aeterm, count(DISTINCT usubjid) AS n, (SELECT count(*) FROM population) AS denom
FROM teaes
GROUP BY aeterm
ORDER BY n DESC, aeterm NULLS LAST
LIMIT 10
