-- Subjects with each named term in each arm of the population, 0 included.
-- uses: population, population_teaes
WITH counts AS (
    SELECT actarm, aeterm, count(DISTINCT usubjid) AS n
    FROM population_teaes
    WHERE aeterm IS NOT NULL
    GROUP BY actarm, aeterm
),
grid AS (
    SELECT actarm, denom, unnest((SELECT list(DISTINCT aeterm) FROM counts)) AS aeterm
    FROM (SELECT actarm, count(*) AS denom FROM population GROUP BY actarm)
)
SELECT actarm, aeterm, coalesce(n, 0) AS n, denom FROM grid LEFT JOIN counts USING (actarm, aeterm)
