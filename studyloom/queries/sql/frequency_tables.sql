WITH cells (table_name, column_name, value) AS (
    SELECT 'dm', unnest(['sex', 'arm', 'armcd', 'actarm']), unnest([sex, arm, armcd, actarm])
    FROM dm
    UNION ALL
    SELECT 'ds_raw',
           unnest(['form', 'instance', 'it_dsdecod']),
           unnest([form, instance, it_dsdecod])
    FROM ds_raw
    UNION ALL
    SELECT 'ex', 'extrt', extrt FROM ex
    UNION ALL
    SELECT 'vs', unnest(['vstestcd', 'visit']), unnest([vstestcd, visit]) FROM vs
    UNION ALL
    SELECT 'adae',
           unnest(['actarm', 'aesoc', 'aesev', 'trtemfl']),
           unnest([actarm, aesoc, aesev, trtemfl])
    FROM adae
)
SELECT table_name, column_name, value,
       count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM cells
GROUP BY table_name, column_name, value
