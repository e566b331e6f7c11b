-- uses: dated_adae, valid_doses
SELECT e.row_id, e.usubjid, aestdt AS onset_date, d.row_id AS dose_row_id, exdose,
       (aestdt - exstdt)::INTEGER AS days_since_start,
       exendt >= aestdt AS on_dose
FROM dated_adae AS e
LEFT JOIN valid_doses AS d ON d.usubjid = e.usubjid AND exstdt <= aestdt
QUALIFY row_number() OVER (PARTITION BY e.row_id ORDER BY exstdt DESC, d.row_id DESC) = 1
