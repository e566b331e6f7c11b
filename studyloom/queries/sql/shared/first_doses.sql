-- Each subject's first valid, completely dated dose.
-- uses: timed_doses
SELECT *
FROM timed_doses
QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY trtsdtm NULLS LAST, row_id) = 1
