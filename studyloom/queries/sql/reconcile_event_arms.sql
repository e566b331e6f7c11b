SELECT DISTINCT adae.usubjid, adae.actarm AS actarm_x, aesoc, aeterm, dm.actarm AS actarm_y,
       CASE
           WHEN dm.usubjid IS NULL THEN 'no_subject'
           WHEN dm.actarm IS NOT DISTINCT FROM adae.actarm THEN 'same'
           ELSE 'differs'
       END AS status
FROM adae
LEFT JOIN dm ON dm.usubjid = adae.usubjid
WHERE trtemfl = 'Y'
