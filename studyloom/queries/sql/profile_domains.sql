-- Each table becomes one JSON object that maps its column names to the lists of their values.
-- uses: dated_dm, dated_ex, dated_vs
WITH contents (table_name, content) AS (
    SELECT 'dm', to_json(t)
    FROM (SELECT list(COLUMNS(lambda c: c NOT LIKE '%dt')) FROM dated_dm) AS t
    UNION ALL
    SELECT 'ds_raw', to_json(t) FROM (SELECT list(COLUMNS(*)) FROM ds_raw) AS t
    UNION ALL
    SELECT 'ex', to_json(t)
    FROM (SELECT list(COLUMNS(lambda c: c NOT LIKE '%dt')) FROM dated_ex) AS t
    UNION ALL
    SELECT 'vs', to_json(t)
    FROM (SELECT list(COLUMNS(lambda c: c NOT LIKE '%dt')) FROM dated_vs) AS t
    UNION ALL
    SELECT 'adae', to_json(t) FROM (SELECT list(COLUMNS(*)) FROM adae) AS t
),
listed AS (
    SELECT table_name,
           len(json_keys(content))::INTEGER AS n_columns,
           unnest(map_entries(content::MAP(VARCHAR, VARCHAR[])), max_depth := 2)
    FROM contents
)
SELECT table_name,
       key AS column_name,
       len(cells) AS n_rows,
       n_columns,
       len([cell FOR cell IN cells IF cell IS NULL]) AS n_null,
       len([cell FOR cell IN cells IF cell = '']) AS n_empty,
       len([cell FOR cell IN cells IF cell = 'NA']) AS n_na_text,
       len(list_distinct(cells)) AS n_distinct
FROM (SELECT *, coalesce(value, []) AS cells FROM listed)
