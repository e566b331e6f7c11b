-- Vital signs with NaN as null, and the date text's day: vsdt.
SELECT * REPLACE (if(isnan(vsstresn), NULL, vsstresn) AS vsstresn),
       try_cast(nullif(regexp_extract(vsdtc, '^0000|^\d{4}-\d\d-\d\d'), '0000') AS DATE) AS vsdt
FROM vs
