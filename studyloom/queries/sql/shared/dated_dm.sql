-- Demographics with NaN as null, and each date text's day: rfstdt, rfendt, rfxstdt, rfxendt.
SELECT * REPLACE (if(isnan(age), NULL, age) AS age),
       try_cast(
           nullif(regexp_extract(COLUMNS('(.*)dtc'), '^0000|^\d{4}-\d\d-\d\d'), '0000') AS DATE
       ) AS '\1dt'
FROM dm
