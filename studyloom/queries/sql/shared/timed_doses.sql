-- Valid, completely dated doses with their start as a timestamp.
-- uses: valid_doses
SELECT *,
       CASE
           WHEN length(exstdtc) <= 11 THEN exstdt::TIMESTAMP
           WHEN regexp_full_match(exstdtc[12:19], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               THEN exstdt + try_cast(exstdtc[12:19] AS TIME)
       END AS trtsdtm,
       CASE WHEN length(exstdtc) = 10 THEN 'H' END AS trtstmf
FROM valid_doses
WHERE usubjid IS NOT NULL AND length(exstdtc) >= 10
