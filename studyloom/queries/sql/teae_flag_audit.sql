-- uses: dated_adae, dated_dm
SELECT row_id, usubjid, trtemfl, aestdt AS onset_date, rfxstdt AS trtsdt,
       CASE
           WHEN trtemfl = 'Y' AND rfxstdtc IS NULL THEN 'flagged_untreated'
           WHEN trtemfl = 'Y' AND aestdt < rfxstdt THEN 'flagged_before_start'
           WHEN trtemfl IS DISTINCT FROM 'Y' AND aestdt >= rfxstdt THEN 'unflagged_after_start'
       END AS finding
FROM dated_adae
JOIN dated_dm USING (usubjid)
WHERE finding IS NOT NULL
