-- uses: first_doses
SELECT usubjid, row_id, trtsdtm, trtstmf FROM first_doses
