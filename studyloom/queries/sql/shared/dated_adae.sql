-- Adverse events with each date text's day: aestdt, aeendt.
SELECT *,
       try_cast(
           nullif(regexp_extract(COLUMNS('(.*)dtc'), '^0000|^\d{4}-\d\d-\d\d'), '0000') AS DATE
       ) AS '\1dt'
FROM adae
