-- uses: report
SELECT *,
       split_part(cell, ' ', 1)::BIGINT AS n,
       trim(split_part(cell, ' ', 2), '(%)')::DOUBLE AS pct
FROM (
    SELECT aesoc,
           aeterm,
           unnest(['high_dose', 'low_dose', 'placebo', 'total']) AS report_column,
           unnest([high_dose, low_dose, placebo, total]) AS cell
    FROM report
)
