-- uses: subject_level, disposition
WITH deaths AS (
    SELECT usubjid, min(dsstdtc)::DATE AS died_on
    FROM disposition
    WHERE dsdecod = 'DEATH'
    GROUP BY usubjid
)
SELECT usubjid, actarm, trtsdt,
       coalesce(died_on, greatest(lstavldt, trtsdt)) AS end_date,
       died_on IS NOT NULL AS died,
       (end_date - trtsdt + 1)::INTEGER AS survival_days,
       (lstavldt > died_on) IS TRUE AS seen_after_death
FROM subject_level
LEFT JOIN deaths USING (usubjid)
WHERE trtsdt IS NOT NULL
