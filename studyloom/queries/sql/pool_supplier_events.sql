-- uses: current_events, delivered_lines
SELECT 'main' AS source, row_id AS source_id, usubjid, actarm, aesoc, aeterm, aesev, aeser, trtemfl,
       aestdtc, aeendtc, NULL::VARCHAR AS file_name, NULL::BIGINT AS n_lines
FROM current_events
UNION ALL
SELECT 'supplier', line_id, usubjid, actarm, aesoc, aeterm, aesev, NULL, trtemfl,
       aestdtc, NULL, file_name, count(*) OVER same_record
FROM delivered_lines
LEFT JOIN dm USING (usubjid)
WHERE status = 'ok'
WINDOW same_record AS (PARTITION BY usubjid, aeseq, if(usubjid IS NULL OR aeseq IS NULL, line_id, NULL))
QUALIFY line_id = max(line_id) OVER same_record
