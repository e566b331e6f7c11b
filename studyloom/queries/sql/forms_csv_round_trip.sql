SELECT row_id, nullif(nullif(COLUMNS(* EXCLUDE (row_id, received_at)), ''), 'NA') FROM ds_raw
