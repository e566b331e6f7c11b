-- uses: standard_forms
SELECT dsterm, count(*) AS n_records, row_number() OVER (ORDER BY count(*) DESC, dsterm) AS row_no
FROM standard_forms
WHERE dsdecod IS NULL AND dsterm IS NOT NULL
GROUP BY dsterm
