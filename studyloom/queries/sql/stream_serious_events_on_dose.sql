-- uses: dated_adae, valid_doses
SELECT e.row_id AS event_row_id, d.row_id AS dose_row_id, usubjid, aeterm, aestdt AS onset_date,
       exdose, greatest(e.received_at, d.received_at) AS known_at
FROM dated_adae AS e
JOIN valid_doses AS d USING (usubjid)
WHERE aeser = 'Y' AND aestdt BETWEEN exstdt AND exendt
