-- uses: dated_vs
SELECT usubjid, vstestcd, visit, vsdtc, vsstresn, vsstresc,
       count(*) AS n_copies,
       min(received_at) AS first_received,
       max(received_at) AS last_received
FROM dated_vs
GROUP BY ALL
