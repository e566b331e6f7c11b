-- uses: keywords
WITH chosen AS (
    SELECT question_id,
           arg_min(filter_value, priority) FILTER (target_column = 'AESEV') AS aesev,
           arg_min(filter_value, priority) FILTER (target_column = 'AESOC') AS aesoc,
           arg_min(filter_value, priority) FILTER (target_column = 'AETERM') AS aeterm
    FROM questions
    LEFT JOIN keywords ON contains(lower(question), keyword)
    GROUP BY question_id
)
SELECT *,
       CASE WHEN coalesce(aesev, aesoc, aeterm) IS NOT NULL THEN (
           SELECT count(DISTINCT usubjid)
           FROM adae
           WHERE (chosen.aesev IS NULL OR upper(adae.aesev) = chosen.aesev)
             AND (chosen.aesoc IS NULL OR upper(adae.aesoc) = chosen.aesoc)
             AND (chosen.aeterm IS NULL OR upper(adae.aeterm) = chosen.aeterm)
       ) END AS n_subjects
FROM chosen
