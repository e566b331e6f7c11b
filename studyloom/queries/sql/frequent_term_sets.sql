-- uses: teaes
WITH RECURSIVE named AS (
    SELECT DISTINCT usubjid, aeterm, count(DISTINCT usubjid) OVER () AS everyone
    FROM teaes
    WHERE aeterm IS NOT NULL
),
common AS (
    SELECT aeterm, everyone, list(usubjid) AS subjects
    FROM named
    GROUP BY aeterm, everyone
    HAVING 100 * count(*) >= greatest(500, everyone)
),
grown AS (
    SELECT [aeterm] AS terms, everyone, subjects FROM common
    UNION ALL
    SELECT list_append(terms, aeterm), g.everyone, list_intersect(g.subjects, c.subjects) AS shared
    FROM grown AS g
    JOIN common AS c ON aeterm > terms[-1]
    WHERE 100 * len(shared) >= greatest(500, g.everyone)
)
SELECT terms, len(terms)::INTEGER AS n_terms, len(subjects) AS n_subjects,
       len(subjects) / everyone AS support
FROM grown
WHERE len(terms) > 1
