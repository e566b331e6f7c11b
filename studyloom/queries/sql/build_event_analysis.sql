-- uses: dated_adae, dated_dm
WITH periods AS (
    SELECT e.*,
           rfxstdt AS trtsdt,
           CASE
               WHEN aestdtc LIKE '0000%' THEN NULL
               WHEN regexp_full_match(aestdtc, '\d{4}-(0[1-9]|1[0-2])') THEN 'D'
               WHEN regexp_full_match(aestdtc, '\d{4}') THEN 'M'
           END AS astdtf,
           try_cast(aestdtc || CASE astdtf WHEN 'D' THEN '-01' WHEN 'M' THEN '-01-01' END AS DATE)
               AS first_day,
           coalesce(trtemfl = 'Y' AND e.usubjid IS NOT NULL, false) AS is_teae
    FROM dated_adae AS e
    LEFT JOIN dated_dm USING (usubjid)
),
onsets AS (
    SELECT *,
           CASE
               WHEN astdtf IS NULL THEN aestdt
               WHEN date_trunc(if(astdtf = 'D', 'month', 'year'), trtsdt) = first_day THEN trtsdt
               ELSE first_day
           END AS astdt
    FROM periods
)
SELECT row_id, usubjid, actarm, aesoc, aeterm, aesev, aeser, trtemfl, trtsdt, astdt, astdtf,
       aeendt AS aendt,
       (astdt - trtsdt + 1)::INTEGER AS astdy,
       if(aeendt >= astdt, aeendt - astdt + 1, NULL)::INTEGER AS adurn,
       if(is_teae AND row_number() OVER per_subject = 1, 'Y', NULL) AS aoccfl,
       if(is_teae AND row_number() OVER per_class = 1, 'Y', NULL) AS aoccsfl,
       if(is_teae AND row_number() OVER per_term = 1, 'Y', NULL) AS aoccpfl
FROM onsets
WINDOW per_subject AS (PARTITION BY is_teae, usubjid ORDER BY astdt NULLS LAST, row_id),
       per_class AS (PARTITION BY is_teae, usubjid, aesoc ORDER BY astdt NULLS LAST, row_id),
       per_term AS (PARTITION BY is_teae, usubjid, aesoc, aeterm ORDER BY astdt NULLS LAST, row_id)
