SELECT row_id,
       row_number() OVER (ORDER BY row_id) AS oak_id,
       'DS_RAW' AS raw_source,
       patnum AS patient_number
FROM ds_raw
