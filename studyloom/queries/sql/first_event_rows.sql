SELECT row_number() OVER (ORDER BY row_id)::INTEGER AS row_no,
       row_id, usubjid, aeterm, aesev, aesoc,
       count(*) OVER () AS table_rows
FROM adae
QUALIFY row_no <= 10
