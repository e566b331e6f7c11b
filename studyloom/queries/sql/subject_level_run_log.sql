-- uses: subject_level
SELECT 'frequency' AS metric, 'ittfl' AS column_name, ittfl AS value, count(*) AS n
FROM subject_level
GROUP BY ittfl
UNION ALL SELECT 'frequency', 'agegr9', agegr9, count(*) FROM subject_level GROUP BY agegr9
UNION ALL SELECT 'rows', NULL, NULL, count(*) FROM subject_level
UNION ALL SELECT 'columns', NULL, NULL, 26
UNION ALL SELECT 'missing', 'trtsdtm', NULL, count(*) - count(trtsdtm) FROM subject_level
UNION ALL SELECT 'missing', 'lstavldt', NULL, count(*) - count(lstavldt) FROM subject_level
