-- uses: current_events
SELECT row_id, usubjid, actarm, aesoc, aeterm, aesev, aeser, trtemfl, aestdtc, aeendtc,
       CASE
           WHEN amendment_id IS NULL THEN 'original'
           WHEN row_id IN (SELECT row_id FROM adae) THEN 'updated'
           ELSE 'inserted'
       END AS origin,
       amendment_id
FROM current_events
