-- Exposure with NaN as null, and each date text's day: exstdt, exendt.
SELECT * REPLACE (if(isnan(exdose), NULL, exdose) AS exdose),
       try_cast(
           nullif(regexp_extract(COLUMNS('(.*)dtc'), '^0000|^\d{4}-\d\d-\d\d'), '0000') AS DATE
       ) AS '\1dt'
FROM ex
