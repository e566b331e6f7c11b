-- uses: wordings, standard_forms, disposition
WITH legacy AS (
    SELECT row_id,
           usubjid,
           dsterm,
           CASE
               WHEN it_dsdecod IS NOT NULL THEN dsdecod
               ELSE (
                   SELECT arg_min(term_value, (tier_no, entry_no))
                   FROM wordings
                   WHERE wording IS NULL
               )
           END AS legacy_dsdecod
    FROM standard_forms
),
compared AS (
    SELECT row_id,
           legacy.usubjid,
           legacy_dsdecod,
           row_number() OVER (PARTITION BY legacy.usubjid ORDER BY row_id)::INTEGER AS legacy_dsseq,
           dsdecod,
           dsseq
    FROM legacy
    LEFT JOIN disposition USING (row_id)
    WHERE legacy.dsterm IS NOT NULL OR legacy_dsdecod IS NOT NULL
)
SELECT *,
       CASE
           WHEN dsseq IS NULL THEN 'added'
           WHEN dsdecod IS DISTINCT FROM legacy_dsdecod THEN 'recoded'
           WHEN dsseq <> legacy_dsseq THEN 'renumbered'
       END AS change
FROM compared
WHERE change IS NOT NULL
