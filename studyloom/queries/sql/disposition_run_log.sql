-- uses: disposition
SELECT 'frequency' AS metric, 'dsdecod' AS column_name, dsdecod AS value, count(*) AS n
FROM disposition
GROUP BY dsdecod
UNION ALL SELECT 'rows', NULL, NULL, count(*) FROM disposition
UNION ALL SELECT 'columns', NULL, NULL, 12
UNION ALL SELECT 'missing', 'dsdtc', NULL, count(*) - count(dsdtc) FROM disposition
UNION ALL SELECT 'missing', 'dsstdtc', NULL, count(*) - count(dsstdtc) FROM disposition
UNION ALL SELECT 'missing', 'dsstdy', NULL, count(*) - count(dsstdy) FROM disposition
