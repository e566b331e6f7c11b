-- uses: last_dates
SELECT usubjid, lstavldt, source FROM last_dates WHERE lstavldt IS NOT NULL
