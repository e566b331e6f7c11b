-- Every version of every adverse event, numbered per record.
WITH versions AS (
    SELECT * RENAME (received_at AS valid_from), false AS is_deleted FROM adae
    UNION BY NAME
    SELECT * RENAME (amended_at AS valid_from) FROM ae_amendments
)
SELECT *,
       row_number() OVER (
           PARTITION BY row_id ORDER BY amendment_id IS NOT NULL, valid_from, amendment_id
       )::INTEGER AS version_no
FROM versions
