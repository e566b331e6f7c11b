-- uses: first_doses, dated_dm
SELECT usubjid, row_id, extrt, exdose, exstdtc, trtsdtm, trtstmf,
       (trtsdtm::DATE - rfxstdt)::INTEGER AS days_from_stated
FROM first_doses
LEFT JOIN dated_dm USING (usubjid)
