-- The subject-level analysis table.
-- uses: dated_dm, first_doses, last_dates
SELECT studyid, usubjid, subjid, siteid, age, ageu, sex, race, ethnic, armcd, arm, actarmcd, actarm,
       country, rfstdtc, rfendtc, rfxstdtc, rfxendtc,
       rfxstdt AS trtsdt,
       rfxendt AS trtedt,
       trtsdtm,
       trtstmf,
       CASE WHEN age < 18 THEN '<18' WHEN age <= 50 THEN '18 - 50' WHEN age > 50 THEN '>50' END
           AS agegr9,
       (1 + (age >= 18)::INTEGER + (age > 50)::INTEGER)::DOUBLE AS agegr9n,
       CASE
           WHEN arm IS NULL OR arm = '' OR armcd = 'Scrnfail' THEN 'N'
           WHEN armcd IS NOT NULL THEN 'Y'
       END AS ittfl,
       lstavldt
FROM dated_dm
LEFT JOIN first_doses USING (usubjid)
LEFT JOIN last_dates USING (usubjid)
