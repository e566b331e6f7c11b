-- The delivered CSV lines but for headers, each with its status and, if it is ok, its values.
WITH split AS (
    SELECT line_id,
           file_name,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS is_well_formed,
           [
               nullif(nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), ''), 'NA')
               FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS fields
    FROM ae_export_lines
    WHERE line_text IS NULL OR NOT (line_text LIKE 'AESEQ%' OR line_text LIKE '"AESEQ"%')
),
judged AS (
    SELECT *,
           CASE
               WHEN is_well_formed IS NOT TRUE THEN 'bad_shape'
               WHEN NOT regexp_full_match(fields[1], '[0-9]{1,9}') THEN 'bad_number'
               ELSE 'ok'
           END AS status,
           CASE WHEN status = 'ok' THEN fields END AS kept
    FROM split
)
SELECT line_id, file_name, status, kept[1]::INTEGER AS aeseq, kept[2] AS usubjid, kept[3] AS aeterm,
       kept[4] AS aesoc, kept[5] AS aesev, kept[6] AS aestdtc, kept[7] AS trtemfl
FROM judged
