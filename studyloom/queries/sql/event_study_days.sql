-- uses: dated_adae, dated_dm
SELECT row_id,
       usubjid,
       aestdt AS onset_date,
       rfstdt AS reference_date,
       (aestdt - rfstdt + 1)::INTEGER AS study_day,
       (aestdt - rfstdt + (aestdt >= rfstdt)::INTEGER)::INTEGER AS study_day_no_zero
FROM dated_adae
LEFT JOIN dated_dm USING (usubjid)
