-- Each subject's last date in every source, the latest of them, and its source.
-- uses: signs_of_life
SELECT *,
       CASE lstavldt
           WHEN vs_last THEN 'VS'
           WHEN ae_last THEN 'AE'
           WHEN ds_last THEN 'DS'
           WHEN ex_last THEN 'EX'
       END AS source
FROM (
    SELECT usubjid,
           max(seen_on) FILTER (source = 'VS') AS vs_last,
           max(seen_on) FILTER (source = 'AE') AS ae_last,
           max(seen_on) FILTER (source = 'DS') AS ds_last,
           max(seen_on) FILTER (source = 'EX') AS ex_last,
           max(seen_on) AS lstavldt
    FROM dm
    LEFT JOIN signs_of_life USING (usubjid)
    GROUP BY usubjid
)
